-- with: profiles
pairs AS (
    SELECT DISTINCT user_id, last_login FROM parsed WHERE user_id IS NOT NULL AND last_login IS NOT NULL
)
SELECT v.id, p.last_login AS login_date
FROM pairs p JOIN member_versions v
  ON v.user_id = p.user_id AND p.last_login BETWEEN v.effective_date AND v.expiration_date

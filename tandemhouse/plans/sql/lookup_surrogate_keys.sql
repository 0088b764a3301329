-- with: profiles
staged AS (
    SELECT user_id, last_login FROM parsed
    WHERE feed_date = DATE '2024-03-02' AND user_id IS NOT NULL AND last_login = DATE '2024-03-01'
)
SELECT v.id, s.last_login AS login_date
FROM staged s JOIN member_versions v ON v.user_id = s.user_id AND v.is_current

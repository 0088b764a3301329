-- with: profiles
pairs AS (
    SELECT DISTINCT user_id, last_login FROM parsed WHERE user_id IS NOT NULL AND last_login IS NOT NULL
)
SELECT user_id, last_login,
       (SELECT coalesce(max(id), 0) FROM member_versions) + row_number() OVER (ORDER BY last_login, user_id) AS id
FROM pairs

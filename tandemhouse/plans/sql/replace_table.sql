-- with: profiles
SELECT user_id, last_login
FROM parsed
WHERE feed_date = DATE '2024-03-04' AND user_id IS NOT NULL AND last_login = DATE '2024-03-03'

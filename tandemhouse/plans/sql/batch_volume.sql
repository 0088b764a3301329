-- with: profiles
SELECT DATE '2024-03-01' AS load_date, count(*)::BIGINT AS staged_rows,
       count(DISTINCT user_id)::BIGINT AS distinct_users
FROM parsed
WHERE feed_date = DATE '2024-03-02' AND user_id IS NOT NULL AND last_login = DATE '2024-03-01'

-- with: profiles
SELECT feed_date, (feed_date - last_login)::INTEGER AS lag_days, count(*)::BIGINT AS rows,
       count(DISTINCT user_id)::BIGINT AS distinct_users
FROM parsed
GROUP BY ALL

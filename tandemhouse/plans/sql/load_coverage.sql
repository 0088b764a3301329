-- with: profiles
days AS (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day),
exports AS (SELECT DISTINCT feed_date - 1 AS day FROM profile_feed),
staged AS (
    SELECT last_login AS day, count(DISTINCT user_id) AS staged_users FROM parsed
    WHERE user_id IS NOT NULL AND last_login = feed_date - 1 GROUP BY 1
),
runs AS (
    SELECT (data_interval_start AT TIME ZONE 'Asia/Shanghai')::DATE - 1 AS day, count(*) AS successful_runs
    FROM batch_runs WHERE state = 'success' GROUP BY 1
),
facts AS (SELECT login_date AS day, count(*) AS fact_rows FROM login_facts GROUP BY 1)
SELECT d.day, e.day IS NOT NULL AS has_export, coalesce(s.staged_users, 0)::BIGINT AS staged_users,
       coalesce(r.successful_runs, 0)::BIGINT AS successful_runs, coalesce(f.fact_rows, 0)::BIGINT AS fact_rows
FROM days d LEFT JOIN exports e USING (day) LEFT JOIN staged s USING (day)
LEFT JOIN runs r USING (day) LEFT JOIN facts f USING (day)

-- with: profiles
staged AS (
    SELECT user_id FROM parsed
    WHERE feed_date = DATE '2024-03-02' AND user_id IS NOT NULL AND last_login = DATE '2024-03-01'
),
b AS (SELECT max(login_date) AS baseline_date FROM login_facts WHERE login_date < DATE '2024-03-01'),
n AS (
    SELECT b.baseline_date,
           (SELECT count(*) FROM login_facts f WHERE f.login_date = b.baseline_date) AS baseline,
           (SELECT count(DISTINCT user_id) FROM staged) AS observed
    FROM b
),
g AS (
    SELECT *, (baseline::DECIMAL(20,0) * 0.9)::DECIMAL(22,1) AS lower,
              (baseline::DECIMAL(20,0) * 1.1)::DECIMAL(22,1) AS upper
    FROM n
),
s AS (
    SELECT *, CASE WHEN baseline_date IS NULL THEN 'no_baseline'
                   WHEN observed >= lower AND observed <= upper THEN 'pass' ELSE 'fail' END AS status
    FROM g
)
SELECT DATE '2024-03-01' AS load_date, observed::BIGINT AS observed, baseline_date, baseline::BIGINT AS baseline,
       lower, upper, status, status <> 'fail' AS passed
FROM s

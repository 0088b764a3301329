-- with: profiles
days AS (SELECT DISTINCT feed_date - 1 AS load_date FROM parsed),
obs AS (
    SELECT d.load_date,
           (SELECT count(DISTINCT p.user_id) FROM parsed p
             WHERE p.feed_date = d.load_date + 1 AND p.user_id IS NOT NULL AND p.last_login = d.load_date) AS observed
    FROM days d
),
chained AS (
    SELECT load_date, observed,
           lag(load_date) OVER (ORDER BY load_date) AS prev_date,
           lag(observed) OVER (ORDER BY load_date) AS prev_observed,
           row_number() OVER (ORDER BY load_date) AS n
    FROM obs
),
first_base AS (
    SELECT max(f.login_date) AS baseline_date FROM login_facts f
    WHERE f.login_date < (SELECT min(load_date) FROM obs)
),
first_count AS (
    SELECT baseline_date, (SELECT count(*) FROM login_facts f WHERE f.login_date = b.baseline_date) AS baseline
    FROM first_base b
),
based AS (
    SELECT c.load_date, c.observed,
           CASE WHEN c.n = 1 THEN (SELECT baseline_date FROM first_count) ELSE c.prev_date END AS baseline_date,
           CASE WHEN c.n = 1 THEN (SELECT baseline FROM first_count) ELSE c.prev_observed END AS baseline
    FROM chained c
)
SELECT load_date, observed::BIGINT AS observed, baseline_date, baseline::BIGINT AS baseline,
       CASE WHEN baseline <> 0 THEN observed::DOUBLE / baseline END AS ratio,
       CASE WHEN baseline_date IS NULL THEN 'no_baseline'
            WHEN observed >= baseline * 0.9 AND observed <= baseline * 1.1 THEN 'pass' ELSE 'fail' END AS status
FROM based

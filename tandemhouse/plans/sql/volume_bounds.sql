WITH b AS (SELECT max(login_date) AS baseline_date FROM login_facts WHERE login_date < DATE '2024-03-01'),
n AS (SELECT b.baseline_date, (SELECT count(*) FROM login_facts f WHERE f.login_date = b.baseline_date) AS baseline FROM b)
SELECT DATE '2024-03-01' AS load_date, baseline_date, baseline::BIGINT AS baseline,
       (baseline::DECIMAL(20,0) * 0.9)::DECIMAL(22,1) AS lower,
       (baseline::DECIMAL(20,0) * 1.1)::DECIMAL(22,1) AS upper
FROM n

-- with: profiles
staged AS (
    SELECT user_id, last_login FROM parsed
    WHERE feed_date = DATE '2024-03-02' AND user_id IS NOT NULL AND last_login = DATE '2024-03-01'
),
batch AS (
    SELECT DISTINCT v.id, s.last_login AS login_date
    FROM staged s JOIN member_versions v ON v.user_id = s.user_id AND v.is_current
)
SELECT id, login_date FROM login_facts
UNION ALL
SELECT id, login_date FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM login_facts f WHERE f.id = b.id AND f.login_date = b.login_date)

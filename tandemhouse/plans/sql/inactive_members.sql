WITH profile AS (
    SELECT user_id, arg_max(country, id) AS country
    FROM member_versions WHERE user_id IS NOT NULL AND is_current GROUP BY user_id
),
last AS (
    SELECT v.user_id, max(f.login_date) AS last_login
    FROM login_facts f JOIN member_versions v ON v.id = f.id
    WHERE v.user_id IS NOT NULL AND f.login_date <= DATE '2024-02-29'
    GROUP BY v.user_id
)
SELECT p.user_id, p.country, l.last_login, (DATE '2024-02-29' - l.last_login)::INTEGER AS days_inactive
FROM profile p LEFT JOIN last l USING (user_id)
WHERE l.last_login IS NULL OR DATE '2024-02-29' - l.last_login >= 7

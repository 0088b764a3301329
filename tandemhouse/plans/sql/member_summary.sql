WITH v AS (SELECT * FROM member_versions WHERE user_id IS NOT NULL),
per AS (
    SELECT user_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions,
           min(effective_date) AS first_effective, max(id) FILTER (WHERE is_current) AS current_id
    FROM v GROUP BY user_id
),
logins AS (
    SELECT v.user_id, count(*) AS logins, max(f.login_date) AS last_login
    FROM login_facts f JOIN v ON v.id = f.id GROUP BY v.user_id
)
SELECT p.user_id, p.versions::BIGINT AS versions, p.current_versions::BIGINT AS current_versions,
       p.first_effective, p.current_id, coalesce(l.logins, 0)::BIGINT AS logins, l.last_login
FROM per p LEFT JOIN logins l USING (user_id)

WITH items AS (
    SELECT DISTINCT f.id, f.login_date, regexp_replace(item, '^\s+|\s+$', '', 'g') AS language, rn
    FROM (SELECT *, row_number() OVER () AS rn FROM login_facts) f
    JOIN member_versions v ON v.id = f.id,
    unnest(string_split(coalesce(v.practicing_language, ''), ',')) AS t(item)
)
SELECT login_date, language, count(*)::BIGINT AS logins
FROM items WHERE language <> ''
GROUP BY ALL

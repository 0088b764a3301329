SELECT f.login_date, v.country, v.practicing_language, count(*)::BIGINT AS logins
FROM login_facts f JOIN member_versions v ON v.id = f.id
GROUP BY ALL

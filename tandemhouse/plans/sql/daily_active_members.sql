SELECT f.login_date, count(*)::BIGINT AS fact_rows, count(DISTINCT v.user_id)::BIGINT AS members,
       count(*) FILTER (WHERE v.id IS NULL)::BIGINT AS orphan_rows
FROM login_facts f LEFT JOIN member_versions v ON v.id = f.id
GROUP BY f.login_date

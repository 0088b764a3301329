WITH k AS (SELECT * FROM member_versions WHERE user_id IS NOT NULL),
proper AS (SELECT * FROM k WHERE effective_date <= expiration_date)
SELECT 'several_current' AS kind, min(id) AS id, NULL::BIGINT AS other_id, user_id
FROM k WHERE is_current GROUP BY user_id HAVING count(*) >= 2
UNION ALL
SELECT 'overlap', a.id, b.id, a.user_id
FROM proper a JOIN proper b ON a.user_id = b.user_id AND a.id < b.id
 AND a.effective_date <= b.expiration_date AND b.effective_date <= a.expiration_date
UNION ALL
SELECT 'ends_before_start', id, NULL, user_id FROM member_versions WHERE expiration_date < effective_date
UNION ALL
SELECT 'null_user', id, NULL, user_id FROM member_versions WHERE user_id IS NULL
UNION ALL
SELECT 'current_not_open', id, NULL, user_id FROM member_versions WHERE is_current AND expiration_date <> DATE '9999-12-31'
UNION ALL
SELECT 'closed_open', id, NULL, user_id FROM member_versions WHERE NOT is_current AND expiration_date = DATE '9999-12-31'

SELECT f.id, f.login_date, v.user_id,
       CASE WHEN v.id IS NULL THEN 'no_version' ELSE 'outside_validity' END AS reason
FROM login_facts f LEFT JOIN member_versions v ON v.id = f.id
WHERE v.id IS NULL OR NOT (f.login_date BETWEEN v.effective_date AND v.expiration_date)

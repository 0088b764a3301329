SELECT id, user_id, name, country, native_language, practicing_language, description, image_url,
       CASE WHEN expiration_date >= DATE '2024-02-14' THEN true ELSE is_current END AS is_current,
       effective_date,
       CASE WHEN expiration_date >= DATE '2024-02-14' THEN DATE '9999-12-31' ELSE expiration_date END AS expiration_date
FROM member_versions
WHERE effective_date < DATE '2024-02-15'

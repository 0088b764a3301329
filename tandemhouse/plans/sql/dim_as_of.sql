SELECT id, user_id, name, country, native_language, practicing_language, description, image_url, is_current, effective_date, expiration_date
FROM member_versions
WHERE effective_date <= DATE '2024-02-15' AND expiration_date >= DATE '2024-02-15'

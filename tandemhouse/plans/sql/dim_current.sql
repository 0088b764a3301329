SELECT id, user_id, name, country, native_language, practicing_language, description, image_url, is_current, effective_date, expiration_date FROM member_versions WHERE is_current

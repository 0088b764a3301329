-- with: profiles
SELECT feed_date, user_id, last_login, name, country, native_language, practicing_language,
       description, image_url, city
FROM parsed

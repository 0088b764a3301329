-- with: profiles
SELECT city, country, description, image_url, last_login, name, native_language,
       practicing_language, user_id, feed_date, exported_at
FROM latest

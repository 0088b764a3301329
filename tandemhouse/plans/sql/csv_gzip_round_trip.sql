-- with: profiles
SELECT NULLIF(city, '') AS city, NULLIF(country, '') AS country, NULLIF(description, '') AS description,
       NULLIF(image_url, '') AS image_url, NULLIF(last_login, '') AS last_login, NULLIF(name, '') AS name,
       NULLIF(native_language, '') AS native_language, NULLIF(practicing_language, '') AS practicing_language,
       NULLIF(user_id, '') AS user_id, feed_date
FROM latest

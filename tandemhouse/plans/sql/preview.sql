-- with: profiles
SELECT city, country, description, image_url, last_login, name, native_language, practicing_language, user_id
FROM latest
WHERE feed_date = DATE '2024-03-02'
ORDER BY user_id NULLS FIRST, last_login NULLS FIRST, name NULLS FIRST, country NULLS FIRST,
         city NULLS FIRST, native_language NULLS FIRST, practicing_language NULLS FIRST,
         description NULLS FIRST, image_url NULLS FIRST
LIMIT 5

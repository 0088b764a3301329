-- with: profiles
day AS (
    SELECT * FROM parsed
    WHERE feed_date = DATE '2024-03-02' AND user_id IS NOT NULL AND last_login = DATE '2024-03-01'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY name DESC NULLS LAST, country DESC NULLS LAST, native_language DESC NULLS LAST,
                 practicing_language DESC NULLS LAST, description DESC NULLS LAST,
                 image_url DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM day
)
SELECT user_id, last_login, name, country, native_language, practicing_language, description,
       image_url, city
FROM ranked WHERE rn = 1

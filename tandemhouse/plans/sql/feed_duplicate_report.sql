-- with: profiles
totals AS (
    SELECT feed_date, count(*) AS rows, count(DISTINCT uid) AS distinct_users FROM typed GROUP BY feed_date
),
distinct_rows AS (
    SELECT feed_date, count(*) AS distinct_rows FROM (
        SELECT DISTINCT feed_date, city, country, description, image_url, last_login, name,
               native_language, practicing_language, user_id FROM typed) GROUP BY feed_date
),
several AS (
    SELECT feed_date, count(*) AS n FROM (
        SELECT feed_date, uid FROM typed WHERE uid IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
    ) GROUP BY feed_date
)
SELECT t.feed_date, t.rows::BIGINT AS rows, d.distinct_rows::BIGINT AS distinct_rows,
       (t.rows - d.distinct_rows)::BIGINT AS repeated_rows, t.distinct_users::BIGINT AS distinct_users,
       coalesce(s.n, 0)::BIGINT AS users_with_several_rows
FROM totals t JOIN distinct_rows d USING (feed_date) LEFT JOIN several s USING (feed_date)

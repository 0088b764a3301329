-- with: profiles
rows AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND last_login IS NOT NULL),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY last_login DESC, feed_date DESC, name DESC NULLS LAST, country DESC NULLS LAST,
                     native_language DESC NULLS LAST, practicing_language DESC NULLS LAST,
                     description DESC NULLS LAST, image_url DESC NULLS LAST, city DESC NULLS LAST) AS rn
        FROM rows) WHERE rn = 1
),
profile AS (
    SELECT user_id, arg_max(name, id) AS name, arg_max(country, id) AS country,
           arg_max(native_language, id) AS native_language, arg_max(practicing_language, id) AS practicing_language
    FROM member_versions WHERE user_id IS NOT NULL AND is_current GROUP BY user_id
),
cmp AS (
    SELECT n.user_id, n.last_login AS feed_last_login, p.user_id IS NOT NULL AS has_profile,
        list_filter([
            CASE WHEN coalesce(n.country, '') <> coalesce(p.country, '') THEN 'country' END,
            CASE WHEN coalesce(n.name, '') <> coalesce(p.name, '') THEN 'name' END,
            CASE WHEN coalesce(n.native_language, '') <> coalesce(p.native_language, '') THEN 'native_language' END,
            CASE WHEN coalesce(n.practicing_language, '') <> coalesce(p.practicing_language, '') THEN 'practicing_language' END
        ], lambda x: x IS NOT NULL) AS diffs
    FROM newest n LEFT JOIN profile p USING (user_id)
)
SELECT user_id, CASE WHEN has_profile THEN diffs END AS differing_columns, feed_last_login
FROM cmp
WHERE NOT has_profile OR len(diffs) > 0

WITH profile AS (
    SELECT user_id, arg_max(country, id) AS country, arg_max(native_language, id) AS native_language,
           arg_max(practicing_language, id) AS practicing_language
    FROM member_versions WHERE user_id IS NOT NULL AND is_current GROUP BY user_id
),
langs AS (
    SELECT user_id, country,
           list_distinct(list_filter(string_split(native_language, ','), lambda x: x <> '')) AS native,
           list_distinct(list_filter(string_split(practicing_language, ','), lambda x: x <> '')) AS practicing
    FROM profile
),
cands AS (
    SELECT u.user_id, count(v.user_id) AS n
    FROM langs u LEFT JOIN langs v ON u.user_id <> v.user_id
     AND len(list_intersect(v.native, u.practicing)) > 0
     AND len(list_intersect(u.native, v.practicing)) > 0
    GROUP BY u.user_id
)
SELECT l.country, count(*)::BIGINT AS members, count(*) FILTER (WHERE c.n > 0)::BIGINT AS matched_members,
       sum(c.n)::BIGINT AS pairs
FROM langs l JOIN cands c USING (user_id)
GROUP BY l.country

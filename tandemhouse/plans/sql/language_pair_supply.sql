WITH profile AS (
    SELECT user_id, arg_max(native_language, id) AS native_language, arg_max(practicing_language, id) AS practicing_language
    FROM member_versions WHERE user_id IS NOT NULL AND is_current GROUP BY user_id
),
pairs AS (
    SELECT DISTINCT user_id, n AS native, p AS practicing
    FROM profile, unnest(string_split(native_language, ',')) AS a(n), unnest(string_split(practicing_language, ',')) AS b(p)
    WHERE n <> '' AND p <> ''
)
SELECT native, practicing, count(*)::BIGINT AS members FROM pairs GROUP BY ALL

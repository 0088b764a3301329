WITH profile AS (
    SELECT user_id, arg_max(native_language, id) AS native_language, arg_max(practicing_language, id) AS practicing_language
    FROM member_versions WHERE user_id IS NOT NULL AND is_current GROUP BY user_id
),
langs AS (
    SELECT user_id,
           list_distinct(list_filter(string_split(native_language, ','), lambda x: x <> '')) AS native,
           list_distinct(list_filter(string_split(practicing_language, ','), lambda x: x <> '')) AS practicing
    FROM profile
),
last AS (
    SELECT v.user_id, max(f.login_date) AS last_login
    FROM login_facts f JOIN member_versions v ON v.id = f.id WHERE v.user_id IS NOT NULL GROUP BY v.user_id
),
pairs AS (
    SELECT u.user_id, v.user_id AS partner_id, l.last_login AS partner_last_login
    FROM langs u JOIN langs v ON u.user_id <> v.user_id
     AND len(list_intersect(v.native, u.practicing)) > 0
     AND len(list_intersect(u.native, v.practicing)) > 0
    LEFT JOIN last l ON l.user_id = v.user_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY partner_last_login DESC NULLS LAST, partner_id) AS rank
    FROM pairs
)
SELECT user_id, partner_id, partner_last_login, rank::BIGINT AS rank FROM ranked WHERE rank <= 3

WITH ordered AS (
    SELECT user_id, id, effective_date, name, country, native_language, practicing_language,
           lag(id) OVER w AS prev_id, lag(name) OVER w AS p_name, lag(country) OVER w AS p_country,
           lag(native_language) OVER w AS p_native, lag(practicing_language) OVER w AS p_practicing
    FROM member_versions WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY effective_date, id)
),
changes AS (
    SELECT effective_date, 'name' AS column_name FROM ordered WHERE prev_id IS NOT NULL AND name IS DISTINCT FROM p_name
    UNION ALL SELECT effective_date, 'country' FROM ordered WHERE prev_id IS NOT NULL AND country IS DISTINCT FROM p_country
    UNION ALL SELECT effective_date, 'native_language' FROM ordered WHERE prev_id IS NOT NULL AND native_language IS DISTINCT FROM p_native
    UNION ALL SELECT effective_date, 'practicing_language' FROM ordered WHERE prev_id IS NOT NULL AND practicing_language IS DISTINCT FROM p_practicing
)
SELECT effective_date, column_name, count(*)::BIGINT AS changes FROM changes GROUP BY ALL

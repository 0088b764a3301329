WITH typed AS (
    SELECT feed_date, exported_at,
        CASE WHEN regexp_matches(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
             THEN TRY_CAST(regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS uid
    FROM profile_feed
),
per_export AS (
    SELECT feed_date, exported_at, count(*) AS rows, count(DISTINCT uid) AS distinct_users
    FROM typed GROUP BY ALL
)
SELECT feed_date, exported_at, rows::BIGINT AS rows, distinct_users::BIGINT AS distinct_users,
       (count(*) OVER (PARTITION BY feed_date))::INTEGER AS exports_for_date,
       exported_at = max(exported_at) OVER (PARTITION BY feed_date) AS is_latest
FROM per_export

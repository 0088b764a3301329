latest AS (
    SELECT f.*
    FROM profile_feed f
    JOIN (SELECT feed_date, max(exported_at) AS exported_at FROM profile_feed GROUP BY feed_date) m
      ON f.feed_date = m.feed_date AND f.exported_at = m.exported_at
),
trimmed AS (
    SELECT *,
        regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid_text,
        regexp_replace(last_login, '^\s+|\s+$', '', 'g') AS login_text
    FROM latest
),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(uid_text, '^[0-9]+$') THEN TRY_CAST(uid_text AS BIGINT) END AS uid,
        CASE
            WHEN regexp_matches(login_text, '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{1,2}, [0-9]{4}$')
            THEN TRY_CAST(printf('%s-%02d-%02d',
                    regexp_extract(login_text, '([0-9]{4})$', 1),
                    list_position(['january','february','march','april','may','june','july','august','september','october','november','december'],
                                  lower(regexp_extract(login_text, '^([A-Za-z]+)', 1))),
                    CAST(regexp_extract(login_text, ' ([0-9]{1,2}),', 1) AS INTEGER)) AS DATE)
            WHEN regexp_matches(login_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(login_text AS DATE)
        END AS login
    FROM trimmed
),
parsed AS (
    SELECT
        feed_date,
        uid AS user_id,
        login AS last_login,
        NULLIF(name, '') AS name,
        NULLIF(country, '') AS country,
        NULLIF(native_language, '') AS native_language,
        NULLIF(practicing_language, '') AS practicing_language,
        NULLIF(description, '') AS description,
        NULLIF(image_url, '') AS image_url,
        NULLIF(city, '') AS city
    FROM typed
)

-- with: profiles
SELECT feed_date, user_id, last_login,
    CASE WHEN uid IS NULL THEN 'bad_user_id'
         WHEN last_login IS NULL OR login_text = '' THEN 'no_last_login'
         WHEN login IS NULL THEN 'bad_last_login' END AS reason
FROM typed
WHERE uid IS NULL OR last_login IS NULL OR login_text = '' OR login IS NULL

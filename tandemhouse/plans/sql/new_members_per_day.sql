SELECT first_date, count(*)::BIGINT AS members
FROM (SELECT user_id, min(effective_date) AS first_date FROM member_versions WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY first_date

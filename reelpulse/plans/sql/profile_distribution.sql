SELECT CAST(n AS BIGINT) AS profile_count, CAST(COUNT(*) AS BIGINT) AS users
FROM (SELECT user_id, COUNT(*) AS n FROM profiles GROUP BY user_id) GROUP BY n

WITH a AS (SELECT (SELECT COUNT(*) FROM users) AS u, (SELECT COUNT(*) FROM profiles) AS p,
                  (SELECT COUNT(DISTINCT user_id) FROM profiles) AS up)
SELECT CAST(u AS BIGINT) AS total_users, CAST(p AS BIGINT) AS total_profiles, CAST(up AS BIGINT) AS users_with_profiles,
       CASE WHEN u = 0 THEN 0.0 ELSE CAST((2 * 100 * p + u) // (2 * u) AS DOUBLE) / 100 END AS avg_per_user,
       CASE WHEN up = 0 THEN 0.0 ELSE CAST((2 * 100 * p + up) // (2 * up) AS DOUBLE) / 100 END AS avg_per_user_with_profile
FROM a

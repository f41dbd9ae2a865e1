WITH m AS (SELECT CASE WHEN oauth_provider IS NOT NULL THEN oauth_provider WHEN email IS NOT NULL THEN 'email'
                       WHEN phone_number IS NOT NULL THEN 'phone' ELSE 'unknown' END AS method FROM users),
c AS (SELECT method, COUNT(*) AS users FROM m GROUP BY method)
SELECT method, CAST(users AS BIGINT) AS users,
       CAST((2 * 1000 * users + SUM(users) OVER ()) // (2 * SUM(users) OVER ()) AS DOUBLE) / 10 AS percentage,
       CAST((2 * 100 * users + SUM(users) OVER ()) // (2 * SUM(users) OVER ()) AS BIGINT) AS percentage_whole
FROM c

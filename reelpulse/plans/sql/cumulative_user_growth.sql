WITH d AS (SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS n FROM users
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT date, CAST(n AS BIGINT) AS new_users,
       CAST((SELECT COUNT(*) FROM users WHERE CAST(created_at AS DATE) < DATE '2025-12-01') + SUM(n) OVER (ORDER BY date) AS BIGINT) AS total_users
FROM d

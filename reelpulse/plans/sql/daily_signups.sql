SELECT CAST(created_at AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS new_users FROM users
WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY 1

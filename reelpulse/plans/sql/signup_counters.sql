SELECT CAST(COUNT(*) AS BIGINT) AS total_users,
       CAST(COUNT(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-31') AS BIGINT) AS today,
       CAST(COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00') AS BIGINT) AS this_month
FROM users

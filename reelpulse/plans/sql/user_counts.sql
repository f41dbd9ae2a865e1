SELECT CAST((SELECT COUNT(*) FROM users) AS BIGINT) AS total_users,
       CAST((SELECT COUNT(*) FROM users WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS BIGINT) AS new_users,
       CAST((SELECT COUNT(DISTINCT user_id) FROM watch_history WHERE CAST(last_watched AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31') AS BIGINT) AS active_users

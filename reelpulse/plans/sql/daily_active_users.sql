SELECT CAST(last_watched AS DATE) AS date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users
FROM watch_history WHERE CAST(last_watched AS DATE) BETWEEN DATE '2025-12-24' AND DATE '2025-12-31' GROUP BY 1

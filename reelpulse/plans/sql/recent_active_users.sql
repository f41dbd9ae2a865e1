WITH l AS (SELECT user_id, MAX(last_watched) AS t FROM watch_history GROUP BY user_id)
SELECT CAST(COUNT(*) FILTER (WHERE t >= TIMESTAMP '2025-12-24 23:59:59') AS BIGINT) AS active_7d,
       CAST(COUNT(*) FILTER (WHERE t >= TIMESTAMP '2025-12-01 23:59:59') AS BIGINT) AS active_30d
FROM l

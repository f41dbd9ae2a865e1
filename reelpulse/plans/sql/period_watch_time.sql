WITH r AS (
  SELECT wh.user_id, CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration AS units
  FROM watch_history wh LEFT JOIN videos v ON v.id = wh.video_id
  WHERE CAST(wh.last_watched AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
a AS (SELECT COALESCE(SUM(units), 0) AS units, COUNT(DISTINCT user_id) AS users FROM r)
SELECT CAST((2 * units + 36000000) // 72000000 AS BIGINT) AS total_hours,
       CAST(CASE WHEN users = 0 THEN 0 ELSE (2 * units + 600000 * users) // (1200000 * users) END AS BIGINT) AS session_minutes
FROM a

WITH a AS (
  SELECT SUM(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration) AS units,
         COUNT(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration) AS n
  FROM watch_history wh LEFT JOIN videos v ON v.id = wh.video_id)
SELECT CAST(CASE WHEN n = 0 THEN 0 ELSE (2 * units + 600000 * n) // (1200000 * n) END AS BIGINT) AS avg_minutes,
       CAST(CASE WHEN n = 0 THEN 0 ELSE (2 * units + 36000000) // 72000000 END AS BIGINT) AS total_hours
FROM a

WITH pairs AS (
  SELECT DISTINCT va.device_type, wh.user_id
  FROM video_analytics va JOIN watch_history wh
    ON wh.video_id = va.video_id AND CAST(wh.last_watched AS DATE) = va.date
  WHERE va.date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'),
d AS (SELECT device_type, COUNT(*) AS user_count FROM pairs GROUP BY device_type)
SELECT device_type, CAST(user_count AS BIGINT) AS user_count,
       CAST((2 * 1000 * user_count + SUM(user_count) OVER ()) // (2 * SUM(user_count) OVER ()) AS DOUBLE) / 10 AS percentage
FROM d

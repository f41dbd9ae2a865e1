WITH h AS (
  SELECT wh.profile_id, COUNT(DISTINCT wh.video_id) AS vw,
         COALESCE(SUM(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration), 0) AS units
  FROM watch_history wh LEFT JOIN videos v ON v.id = wh.video_id GROUP BY wh.profile_id)
SELECT p.id AS profile_id, p.user_id, p.profile_index, p.name, p.img, CAST(COALESCE(h.vw, 0) AS BIGINT) AS videos_watched,
       CAST(COALESCE(h.units, 0) AS DOUBLE) / 10000 AS watch_seconds,
       CAST((2 * COALESCE(h.units, 0) * 100 + 36000000) // 72000000 AS DOUBLE) / 100 AS watch_hours
FROM profiles p LEFT JOIN h ON h.profile_id = p.id

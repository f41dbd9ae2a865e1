WITH a AS (
  SELECT wh.user_id, COALESCE(SUM(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration), 0) AS units,
         COUNT(DISTINCT wh.video_id) AS videos, COUNT(DISTINCT wh.profile_id) AS profiles, MAX(wh.last_watched) AS last_active
  FROM watch_history wh LEFT JOIN videos v ON v.id = wh.video_id
  WHERE CAST(wh.last_watched AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
    AND wh.user_id IN (SELECT id FROM users)
  GROUP BY wh.user_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, a.user_id) AS BIGINT) AS position, a.user_id, u.email,
       COALESCE(u.display_name, 'Anonymous') AS name, CAST(units AS DOUBLE) / 10000 AS watch_seconds,
       CAST(videos AS BIGINT) AS videos, CAST(profiles AS BIGINT) AS profiles, last_active
FROM a JOIN users u ON u.id = a.user_id ORDER BY units DESC, a.user_id LIMIT 20

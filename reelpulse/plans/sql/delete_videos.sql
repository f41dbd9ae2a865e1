WITH d AS (SELECT DISTINCT target_id AS id FROM change_requests
           WHERE kind = 'delete' AND actor_id IN (SELECT id FROM admins WHERE role IN ('admin', 'super_admin'))
             AND target_id IN (SELECT id FROM videos)),
c AS (
  SELECT 'videos' AS table_name, (SELECT COUNT(*) FROM videos) AS b, (SELECT COUNT(*) FROM videos WHERE id IN (SELECT id FROM d)) AS r
  UNION ALL SELECT 'video_analytics', (SELECT COUNT(*) FROM video_analytics), (SELECT COUNT(*) FROM video_analytics WHERE video_id IN (SELECT id FROM d))
  UNION ALL SELECT 'watch_history', (SELECT COUNT(*) FROM watch_history), (SELECT COUNT(*) FROM watch_history WHERE video_id IN (SELECT id FROM d))
  UNION ALL SELECT 'comments', (SELECT COUNT(*) FROM comments), (SELECT COUNT(*) FROM comments WHERE video_id IN (SELECT id FROM d)))
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(r AS BIGINT) AS rows_removed, CAST(b - r AS BIGINT) AS rows_after FROM c

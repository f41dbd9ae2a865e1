WITH gu AS (SELECT id FROM users WHERE id IN (SELECT target_id FROM change_requests WHERE kind = 'delete_user')),
gp AS (SELECT id FROM profiles WHERE user_id IN (SELECT id FROM gu)),
c AS (
  SELECT 'users' AS table_name, (SELECT COUNT(*) FROM users) AS b, (SELECT COUNT(*) FROM users WHERE id IN (SELECT id FROM gu)) AS r
  UNION ALL SELECT 'profiles', (SELECT COUNT(*) FROM profiles), (SELECT COUNT(*) FROM profiles WHERE id IN (SELECT id FROM gp))
  UNION ALL SELECT 'watchlist', (SELECT COUNT(*) FROM watchlist), (SELECT COUNT(*) FROM watchlist WHERE profile_id IN (SELECT id FROM gp))
  UNION ALL SELECT 'watch_history', (SELECT COUNT(*) FROM watch_history),
    (SELECT COUNT(*) FROM watch_history WHERE user_id IN (SELECT id FROM gu) OR profile_id IN (SELECT id FROM gp))
  UNION ALL SELECT 'comments', (SELECT COUNT(*) FROM comments),
    (SELECT COUNT(*) FROM comments WHERE user_id IN (SELECT id FROM gu) OR profile_id IN (SELECT id FROM gp)))
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(r AS BIGINT) AS rows_removed, CAST(b - r AS BIGINT) AS rows_after FROM c

WITH m AS (
  SELECT id, title, views, created_at FROM videos
  WHERE status = 'published' AND (
    translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%river%'
    OR translate(title_km, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%river%'
    OR translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%river%'
    OR translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%river%')),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY views DESC NULLS LAST, created_at DESC NULLS LAST, id) AS position FROM m)
SELECT CAST(position AS BIGINT) AS position, id, title, views, created_at, CAST((SELECT COUNT(*) FROM m) AS BIGINT) AS total_count
FROM r WHERE position <= 20

WITH pub AS (SELECT *, translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM videos WHERE status = 'published'),
hero AS (
  SELECT * FROM (SELECT ROW_NUMBER() OVER (ORDER BY featured_order ASC NULLS FIRST, created_at DESC, id) AS position, id FROM pub WHERE featured) WHERE position <= 5
  UNION ALL
  SELECT * FROM (SELECT ROW_NUMBER() OVER (ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, id) AS position, id FROM pub) WHERE position <= 5 AND NOT EXISTS (SELECT 1 FROM pub WHERE featured)),
s AS (
  SELECT 1 AS shelf, 'hero' AS section_key, position, id FROM hero
  UNION ALL SELECT 2, 'you_may_like', ROW_NUMBER() OVER (ORDER BY md5('home' || id), id), id FROM pub
  UNION ALL SELECT 3, 'keep_watching', ROW_NUMBER() OVER (ORDER BY views DESC NULLS LAST, id), id FROM pub
  UNION ALL SELECT 4, 'omg', ROW_NUMBER() OVER (ORDER BY views DESC NULLS LAST, id), id FROM pub
    WHERE t LIKE '%controversial%' OR t LIKE '%viral%' OR t LIKE '%omg%'
  UNION ALL SELECT 5, 'world_watching', ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id), id FROM pub
    WHERE category = 'world' OR t LIKE '%cambodia%' OR t LIKE '%international%'
  UNION ALL SELECT 6, 'best_hit', ROW_NUMBER() OVER (ORDER BY likes DESC NULLS LAST, views DESC NULLS LAST, id), id FROM pub
  UNION ALL SELECT 7, 'comedy', ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id), id FROM pub
    WHERE category = 'comedy' OR t LIKE '%comedy%' OR t LIKE '%funny%'
  UNION ALL SELECT 8, 'originals', ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id), id FROM pub WHERE is_original
  UNION ALL SELECT 9, 'events', ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id), id FROM pub
    WHERE category = 'events' OR t LIKE '%event%' OR t LIKE '%live%'
  UNION ALL SELECT 10, 'community', ROW_NUMBER() OVER (ORDER BY likes DESC NULLS LAST, id), id FROM pub
    WHERE category = 'community' OR t LIKE '%community%')
SELECT CAST(shelf AS BIGINT) AS shelf, section_key, CAST(position AS BIGINT) AS position, id AS video_id, shelf = 6 AS short_list
FROM s WHERE position <= CASE shelf WHEN 1 THEN 5 WHEN 6 THEN 10 WHEN 9 THEN 6 ELSE 18 END

WITH p AS (SELECT id, title, created_at, ROW_NUMBER() OVER (ORDER BY created_at DESC, id) AS position
           FROM videos WHERE status = 'published' AND category = 'comedy')
SELECT CAST(position AS BIGINT) AS position, id, title, created_at,
       CAST((SELECT COUNT(*) FROM p) AS BIGINT) AS total_count, CAST(CEIL((SELECT COUNT(*) FROM p) / 20.0) AS BIGINT) AS total_pages
FROM p WHERE position <= 20

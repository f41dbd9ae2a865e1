WITH m AS (SELECT * FROM videos WHERE category = 'music'),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position FROM m)
SELECT CAST(r.position AS BIGINT) AS position, r.id, r.title, r.category, r.status, r.featured, r.created_at,
       a.name AS uploaded_by_name, CAST((SELECT COUNT(*) FROM m) AS BIGINT) AS total_count,
       CAST(CEIL((SELECT COUNT(*) FROM m) / 20.0) AS BIGINT) AS total_pages
FROM r LEFT JOIN admins a ON a.id = r.uploaded_by WHERE r.position <= 20

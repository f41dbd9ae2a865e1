SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, id) AS BIGINT) AS position, id, title, created_at
FROM videos WHERE status = 'published' ORDER BY created_at DESC, id LIMIT 18

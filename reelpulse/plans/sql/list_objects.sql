WITH o AS (SELECT DISTINCT key, size, uploaded, content_type FROM asset_objects WHERE starts_with(key, 'thumbnails/'))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY key) AS BIGINT) AS position, key, size, uploaded, content_type,
       (SELECT COUNT(*) FROM o) > 100 AS truncated
FROM o ORDER BY key LIMIT 100

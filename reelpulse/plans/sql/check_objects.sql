WITH k AS (SELECT DISTINCT r2_key AS key, 'video' AS kind FROM videos WHERE r2_key IS NOT NULL UNION
           SELECT DISTINCT r2_thumbnail_key, 'thumbnail' FROM videos WHERE r2_thumbnail_key IS NOT NULL),
o AS (SELECT DISTINCT key, size, uploaded, content_type FROM asset_objects)
SELECT k.key, k.kind, o.key IS NOT NULL AS exists, o.size, o.uploaded, o.content_type FROM k LEFT JOIN o ON o.key = k.key

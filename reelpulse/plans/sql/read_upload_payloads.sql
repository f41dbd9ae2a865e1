WITH r AS (SELECT DISTINCT seq, body FROM change_requests WHERE kind = 'upload'),
p AS (SELECT seq, body, COALESCE(json_valid(body) AND json_type(body) = 'OBJECT', FALSE) AS parsed FROM r)
SELECT seq, parsed,
       CASE WHEN parsed THEN json_extract_string(body, '$.title') END AS title,
       CASE WHEN parsed THEN json_extract_string(body, '$.titleKm') END AS title_km,
       CASE WHEN parsed THEN json_extract_string(body, '$.description') END AS description,
       CASE WHEN parsed THEN json_extract_string(body, '$.category') END AS category,
       CASE WHEN parsed THEN json_extract_string(body, '$.language') END AS language,
       CASE WHEN parsed THEN json_extract_string(body, '$.ageRating') END AS age_rating,
       CASE WHEN parsed THEN json_extract_string(body, '$.orientation') END AS orientation,
       CASE WHEN parsed THEN json_extract_string(body, '$.videoR2Key') END AS video_r2_key,
       CASE WHEN parsed THEN json_extract_string(body, '$.thumbnailR2Key') END AS thumbnail_r2_key,
       CASE WHEN parsed AND json_type(body, '$.tags') = 'ARRAY' THEN CAST(json_extract(body, '$.tags') AS VARCHAR[]) END AS tags,
       COALESCE(parsed AND json_exists(body, '$.tags'), FALSE) AS has_tags,
       CASE WHEN NOT parsed THEN body END AS raw
FROM p

-- Upload requests turned into new catalog rows: keys snake-cased, aliases resolved, defaults filled.
WITH r AS (SELECT DISTINCT seq, ts, actor_id, body FROM change_requests WHERE kind = 'upload'),
p AS (SELECT *, COALESCE(json_valid(body) AND json_type(body) = 'OBJECT', FALSE) AS obj FROM r),
f AS (
  SELECT seq, actor_id, obj,
         CASE WHEN obj THEN json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'title')) || '"') END AS title,
         CASE WHEN obj THEN json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'category')) || '"') END AS category,
         CASE WHEN obj THEN NULLIF(json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'video_r2key')) || '"'), '') END AS r2_key,
         CASE WHEN obj THEN COALESCE(NULLIF(json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'thumbnail_r2key')) || '"'), ''), NULLIF(json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'thumbnail_r2_key')) || '"'), '')) END AS r2_thumbnail_key,
         CASE WHEN obj THEN COALESCE(NULLIF(json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'status')) || '"'), ''), 'draft') END AS status,
         CASE WHEN obj THEN COALESCE(NULLIF(json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'language')) || '"'), ''), 'km') END AS language,
         CASE WHEN obj THEN COALESCE(NULLIF(json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'age_rating')) || '"'), ''), 'all') END AS age_rating,
         CASE WHEN obj THEN COALESCE(NULLIF(json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'orientation')) || '"'), ''), 'portrait') END AS orientation,
         CASE WHEN obj THEN COALESCE(NULLIF(json_extract_string(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'aspect_ratio')) || '"'), ''), '9:16') END AS aspect_ratio,
         CASE WHEN obj AND list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'tags')) IS NOT NULL THEN
              CASE WHEN json_type(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'tags')) || '"') = 'NULL' THEN NULL
                   WHEN json_type(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'tags')) || '"') = 'ARRAY' THEN CAST(json_extract(body, '$."' || list_last(list_filter(json_keys(body), lambda k: lower(regexp_replace(k, '([a-z])([A-Z])', '\1_\2', 'g')) = 'tags')) || '"') AS VARCHAR[])
                   ELSE [] END END AS tags
  FROM p),
a AS (
  SELECT *,
         CASE WHEN NOT obj THEN 'malformed_body' WHEN COALESCE(title, '') = '' THEN 'missing_title'
              WHEN COALESCE(category, '') = '' THEN 'missing_category' WHEN r2_key IS NULL THEN 'missing_r2_key'
              WHEN category NOT IN ('politics', 'world', 'music', 'cars_motos', 'sports', 'travel', 'made_in_cambodia', 'latest', 'events', 'comedy', 'originals', 'community', 'education') THEN 'invalid_category' END AS reason
  FROM f)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN md5('video' || chr(1) || CAST(seq AS VARCHAR)) END AS video_id,
       CASE WHEN reason IS NULL THEN title END AS title, CASE WHEN reason IS NULL THEN category END AS category,
       CASE WHEN reason IS NULL THEN status END AS status, CASE WHEN reason IS NULL THEN language END AS language,
       CASE WHEN reason IS NULL THEN age_rating END AS age_rating, CASE WHEN reason IS NULL THEN orientation END AS orientation,
       CASE WHEN reason IS NULL THEN aspect_ratio END AS aspect_ratio, CASE WHEN reason IS NULL THEN r2_key END AS r2_key,
       CASE WHEN reason IS NULL THEN r2_thumbnail_key END AS r2_thumbnail_key,
       CASE WHEN reason IS NULL THEN 'https://media.example.net/' || r2_key END AS video_url,
       CASE WHEN reason IS NULL AND r2_thumbnail_key IS NOT NULL THEN 'https://media.example.net/' || r2_thumbnail_key END AS thumbnail_url,
       CASE WHEN reason IS NULL THEN tags END AS tags, CASE WHEN reason IS NULL THEN actor_id END AS uploaded_by
FROM a

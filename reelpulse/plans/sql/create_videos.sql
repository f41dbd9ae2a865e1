WITH r AS (SELECT DISTINCT seq, actor_id, body FROM change_requests WHERE kind = 'create'),
p AS (SELECT seq, actor_id, json_valid(body) AND starts_with(ltrim(body), '{') AS obj, body FROM r),
f AS (SELECT seq, actor_id, obj,
             CASE WHEN obj THEN json_extract_string(body, '$.title') END AS title,
             CASE WHEN obj THEN json_extract_string(body, '$.category') END AS category,
             CASE WHEN obj THEN NULLIF(json_extract_string(body, '$.description'), '') END AS description,
             CASE WHEN obj THEN COALESCE(TRY_CAST(json_extract_string(body, '$.duration') AS BIGINT), 0) END AS duration,
             CASE WHEN obj THEN COALESCE(NULLIF(json_extract_string(body, '$.language'), ''), 'km') END AS language,
             CASE WHEN obj THEN json_extract(body, '$.tags') END AS tags_json FROM p),
a AS (SELECT *, obj AND COALESCE(title, '') <> '' AND COALESCE(category, '') <> ''
               AND category IN ('politics','world','music','cars_motos','sports','travel','made_in_cambodia','latest','events','comedy','originals','community','education') AS accepted
      FROM f)
SELECT seq, accepted,
       CASE WHEN accepted THEN NULL WHEN NOT obj THEN 'malformed_body' WHEN COALESCE(title, '') = '' THEN 'missing_title'
            WHEN COALESCE(category, '') = '' THEN 'missing_category' ELSE 'invalid_category' END AS reason,
       CASE WHEN accepted THEN md5('video' || chr(1) || CAST(seq AS VARCHAR)) END AS video_id,
       CASE WHEN accepted THEN title END AS title, CASE WHEN accepted THEN category END AS category,
       CASE WHEN accepted THEN description END AS description, CASE WHEN accepted THEN 'draft' END AS status,
       CASE WHEN accepted THEN duration END AS duration,
       CASE WHEN accepted THEN CASE WHEN tags_json IS NOT NULL AND json_type(tags_json) = 'ARRAY' THEN CAST(tags_json AS VARCHAR[]) ELSE [] END END AS tags,
       CASE WHEN accepted THEN language END AS language, CASE WHEN accepted THEN actor_id END AS uploaded_by
FROM a

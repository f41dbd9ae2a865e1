WITH r AS (SELECT DISTINCT seq, ts, actor_id, body FROM change_requests WHERE kind = 'feature' AND json_valid(body)),
f AS (SELECT seq, ts, actor_id, json_extract_string(body, '$.video_id') AS video_id, json_extract_string(body, '$.section_key') AS section_key,
             TRY_CAST(json_extract_string(body, '$.display_order') AS BIGINT) AS display_order FROM r),
ok AS (SELECT * FROM f WHERE video_id IN (SELECT id FROM videos)),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY video_id, section_key ORDER BY seq DESC) AS k FROM ok)
SELECT video_id, section_key, COALESCE(display_order, 0) AS display_order, TRUE AS is_active,
       CAST(NULL AS TIMESTAMP) AS start_date, CAST(NULL AS TIMESTAMP) AS end_date, actor_id AS created_by, ts AS created_at
FROM w WHERE k = 1

WITH r AS (SELECT DISTINCT seq, ts, target_id FROM change_requests WHERE kind = 'publish'),
ok AS (SELECT r.target_id AS id, arg_max(r.ts, r.seq) AS t FROM r JOIN videos v ON v.id = r.target_id
       WHERE COALESCE(v.video_url, '') <> '' OR COALESCE(v.r2_key, '') <> '' GROUP BY r.target_id)
SELECT v.id, CASE WHEN ok.t IS NOT NULL THEN 'published' ELSE v.status END AS status,
       COALESCE(ok.t, v.published_at) AS published_at, v.updated_at, ok.t IS NOT NULL AS published_now
FROM videos v LEFT JOIN ok ON ok.id = v.id

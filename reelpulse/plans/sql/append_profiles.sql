WITH r AS (SELECT DISTINCT seq, ts, target_id, body FROM change_requests WHERE kind = 'add_profile'),
p AS (SELECT seq, ts, target_id,
             CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.name') END AS name,
             CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.img') END AS img FROM r),
ok AS (SELECT * FROM p WHERE target_id IN (SELECT id FROM users) AND name IS NOT NULL AND img IS NOT NULL),
m AS (SELECT user_id, MAX(profile_index) AS mx FROM profiles GROUP BY user_id)
SELECT ok.seq, md5('profile' || chr(1) || CAST(ok.seq AS VARCHAR)) AS profile_id, ok.target_id AS user_id,
       CAST(COALESCE(m.mx, -1) + ROW_NUMBER() OVER (PARTITION BY ok.target_id ORDER BY ok.seq) AS BIGINT) AS profile_index,
       ok.name, ok.img, TRUE AS is_profile, ok.ts AS created_at
FROM ok LEFT JOIN m ON m.user_id = ok.target_id

WITH r AS (SELECT DISTINCT seq, target_id, body FROM change_requests WHERE kind = 'patch_profile'),
p AS (SELECT seq, target_id AS user_id, TRY_CAST(json_extract_string(body, '$.profile_index') AS BIGINT) AS profile_index,
             NULLIF(json_extract_string(body, '$.name'), '') AS name, NULLIF(json_extract_string(body, '$.img'), '') AS img
      FROM r WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
ok AS (SELECT p.*, pr.name AS old_name, pr.img AS old_img FROM p JOIN profiles pr USING (user_id, profile_index)),
l AS (SELECT user_id, profile_index, arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS nn, arg_max(img, seq) FILTER (WHERE img IS NOT NULL) AS ni,
             bool_or(COALESCE(name <> old_name, FALSE) OR COALESCE(img <> old_img, FALSE)) AS ch
      FROM ok GROUP BY user_id, profile_index)
SELECT pr.id, pr.user_id, pr.profile_index, COALESCE(l.nn, pr.name) AS name, COALESCE(l.ni, pr.img) AS img, COALESCE(l.ch, FALSE) AS changed
FROM profiles pr LEFT JOIN l USING (user_id, profile_index)

WITH r AS (SELECT DISTINCT seq, target_id, body FROM change_requests WHERE kind = 'update_email'),
p AS (SELECT seq, target_id, CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.email') END AS email FROM r),
c AS (SELECT *, COALESCE(email, '') <> '' AND target_id IN (SELECT id FROM users)
              AND email NOT IN (SELECT email FROM users WHERE email IS NOT NULL) AS cand FROM p),
a AS (SELECT * FROM c WHERE cand AND seq = (SELECT MIN(c2.seq) FROM c c2 WHERE c2.cand AND c2.email = c.email)),
l AS (SELECT target_id, arg_max(email, seq) AS e FROM a GROUP BY target_id)
SELECT u.id, COALESCE(l.e, u.email) AS email, l.e IS NOT NULL AS changed FROM users u LEFT JOIN l ON l.target_id = u.id

WITH l AS (
  SELECT target_id AS id, MAX(ts) AS t FROM (SELECT DISTINCT seq, ts, target_id, body FROM change_requests WHERE kind = 'login')
  WHERE json_valid(body) AND lower(json_extract_string(body, '$.success')) = 'true' GROUP BY target_id)
SELECT a.id, CASE WHEN a.is_active AND l.t IS NOT NULL THEN l.t ELSE a.last_login END AS last_login,
       COALESCE(a.is_active AND l.t IS NOT NULL, FALSE) AS updated
FROM admins a LEFT JOIN l ON l.id = a.id

WITH r AS (SELECT DISTINCT seq, body FROM change_requests WHERE kind = 'signup'),
k AS (SELECT DISTINCT lower(regexp_replace(json_extract_string(body, '$.email'), '^[\s\p{Z}\x{0085}\x{FEFF}]+|[\s\p{Z}\x{0085}\x{FEFF}]+$', '', 'g')) AS key_email
      FROM r WHERE json_valid(body) AND starts_with(ltrim(body), '{'))
SELECT k.key_email, u.id AS user_id, u.created_at, u.display_name, u.oauth_provider
FROM k JOIN users u ON u.email = k.key_email WHERE k.key_email IS NOT NULL

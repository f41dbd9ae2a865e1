WITH r AS (SELECT DISTINCT seq, ts, body FROM change_requests WHERE kind = 'signup'),
p AS (
  SELECT seq, ts,
         CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.email') END AS raw,
         CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.password_hash') END AS pw
  FROM r),
q AS (
  SELECT *, lower(regexp_replace(raw, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS stored,
         COALESCE(regexp_full_match(raw, '[^@\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+@[^@\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+\.[^@\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+'), FALSE) AS valid
  FROM p),
c AS (SELECT *, valid AND COALESCE(pw, '') <> '' AND stored NOT IN (SELECT email FROM users WHERE email IS NOT NULL) AS cand FROM q),
f AS (SELECT *, cand AND seq = MIN(CASE WHEN cand THEN seq END) OVER (PARTITION BY stored) AS accepted FROM c)
SELECT seq, accepted,
       CASE WHEN accepted THEN NULL WHEN NOT valid THEN 'invalid_email' WHEN COALESCE(pw, '') = '' THEN 'missing_password'
            WHEN stored IN (SELECT email FROM users WHERE email IS NOT NULL) THEN 'email_taken' ELSE 'duplicate_email' END AS reason,
       CASE WHEN accepted THEN md5('user' || chr(1) || CAST(seq AS VARCHAR)) END AS user_id,
       CASE WHEN accepted THEN stored END AS email, CASE WHEN accepted THEN ts END AS created_at,
       CAST(CASE WHEN accepted THEN 2 ELSE 0 END AS BIGINT) AS profiles_created
FROM f

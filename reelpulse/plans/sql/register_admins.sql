WITH r AS (SELECT DISTINCT seq, actor_id, body FROM change_requests WHERE kind = 'register_admin'),
p AS (SELECT seq, actor_id,
             CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.email') END AS email,
             CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.name') END AS name,
             CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.password_hash') END AS pw,
             CASE WHEN json_valid(body) AND starts_with(ltrim(body), '{') THEN json_extract_string(body, '$.role') END AS role FROM r),
c AS (SELECT *, actor_id IN (SELECT id FROM admins WHERE role = 'super_admin')
              AND COALESCE(email, '') <> '' AND COALESCE(name, '') <> '' AND COALESCE(pw, '') <> ''
              AND (role IS NULL OR role IN ('super_admin', 'admin', 'editor', 'moderator'))
              AND email NOT IN (SELECT email FROM admins) AS cand FROM p),
f AS (SELECT *, cand AND seq = MIN(CASE WHEN cand THEN seq END) OVER (PARTITION BY email) AS accepted FROM c)
SELECT seq, accepted,
       CASE WHEN accepted THEN NULL
            WHEN actor_id IS NULL OR actor_id NOT IN (SELECT id FROM admins WHERE role = 'super_admin') THEN 'not_authorized'
            WHEN COALESCE(email, '') = '' OR COALESCE(name, '') = '' OR COALESCE(pw, '') = '' THEN 'missing_field'
            WHEN role IS NOT NULL AND role NOT IN ('super_admin', 'admin', 'editor', 'moderator') THEN 'invalid_role'
            ELSE 'email_taken' END AS reason,
       CASE WHEN accepted THEN email END AS email, CASE WHEN accepted THEN name END AS name,
       CASE WHEN accepted THEN COALESCE(role, 'editor') END AS role, CASE WHEN accepted THEN TRUE END AS is_active
FROM f

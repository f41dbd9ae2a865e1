WITH r AS (SELECT DISTINCT target_id AS user_id, TRY_CAST(json_extract_string(body, '$.profile_index') AS BIGINT) AS profile_index
           FROM change_requests WHERE kind = 'delete_profile' AND json_valid(body) AND starts_with(ltrim(body), '{')),
doomed AS (SELECT p.id, p.user_id FROM profiles p JOIN r USING (user_id, profile_index)),
affected AS (SELECT DISTINCT user_id FROM doomed),
surv AS (SELECT * FROM profiles WHERE id NOT IN (SELECT id FROM doomed)),
renum AS (
  SELECT s.*, CASE WHEN profile_index > 1 THEN ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY profile_index, id) - 1 ELSE profile_index END AS new_index
  FROM surv s WHERE user_id IN (SELECT user_id FROM affected)),
clash AS (SELECT DISTINCT user_id FROM (SELECT user_id, new_index FROM renum GROUP BY 1, 2 HAVING COUNT(*) > 1))
SELECT id, user_id, profile_index FROM surv WHERE user_id NOT IN (SELECT user_id FROM affected) OR user_id IS NULL
UNION ALL
SELECT id, user_id, CAST(CASE WHEN user_id IN (SELECT user_id FROM clash) THEN profile_index ELSE new_index END AS BIGINT) FROM renum

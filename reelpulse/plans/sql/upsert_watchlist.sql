WITH r AS (SELECT DISTINCT seq, ts, target_id, body FROM change_requests WHERE kind = 'save_watchlist'),
p AS (
  SELECT seq, ts, target_id,
         TRY_CAST(json_extract_string(body, '$.profile_index') AS BIGINT) AS profile_index,
         COALESCE(NULLIF(TRY_CAST(json_extract_string(body, '$.movie_id') AS BIGINT), 0), TRY_CAST(json_extract_string(body, '$.id') AS BIGINT)) AS movie_id,
         COALESCE(NULLIF(json_extract_string(body, '$.title'), ''), json_extract_string(body, '$.name')) AS title,
         COALESCE(NULLIF(json_extract_string(body, '$.media_type'), ''), 'movie') AS media_type,
         json_extract_string(body, '$.poster_path') AS poster_path, json_extract_string(body, '$.backdrop_path') AS backdrop_path
  FROM r WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
ok AS (SELECT pr.id AS profile_id, p.* FROM p JOIN profiles pr ON pr.user_id = p.target_id AND pr.profile_index = p.profile_index
       WHERE COALESCE(p.movie_id, 0) <> 0 AND COALESCE(p.title, '') <> ''),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY profile_id, movie_id ORDER BY seq DESC) AS k FROM ok) WHERE k = 1)
SELECT profile_id, movie_id, title, media_type, poster_path, backdrop_path, ts AS added_at FROM l
UNION ALL
SELECT w.profile_id, w.movie_id, w.title, w.media_type, w.poster_path, w.backdrop_path, w.added_at FROM watchlist w
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.profile_id = w.profile_id AND l.movie_id = w.movie_id)

SELECT 'users' AS table_name, id AS user_id, CAST(NULL AS BIGINT) AS profile_index, CAST(NULL AS BIGINT) AS movie_id, email,
       CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS img, CAST(NULL AS BOOLEAN) AS is_profile, CAST(NULL AS VARCHAR) AS title
FROM users
UNION ALL
SELECT 'profiles', p.user_id, p.profile_index, NULL, NULL, p.name, p.img, p.is_profile, NULL
FROM profiles p WHERE p.user_id IN (SELECT id FROM users)
UNION ALL
SELECT 'watchlist', p.user_id, p.profile_index, w.movie_id, NULL, NULL, NULL, NULL, w.title
FROM watchlist w JOIN profiles p ON p.id = w.profile_id WHERE p.user_id IN (SELECT id FROM users)

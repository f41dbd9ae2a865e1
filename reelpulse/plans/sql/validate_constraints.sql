-- Every NOT NULL, CHECK, primary-key and UNIQUE violation of the store's rules, one rule at a time.
SELECT 'users' AS table_name, id AS row_id, 'not_null' AS rule, 'password_hash' AS column_name FROM users WHERE password_hash IS NULL
UNION ALL
SELECT 'profiles' AS table_name, id AS row_id, 'not_null' AS rule, 'user_id' AS column_name FROM profiles WHERE user_id IS NULL
UNION ALL
SELECT 'profiles' AS table_name, id AS row_id, 'not_null' AS rule, 'profile_index' AS column_name FROM profiles WHERE profile_index IS NULL
UNION ALL
SELECT 'profiles' AS table_name, id AS row_id, 'not_null' AS rule, 'name' AS column_name FROM profiles WHERE name IS NULL
UNION ALL
SELECT 'profiles' AS table_name, id AS row_id, 'not_null' AS rule, 'img' AS column_name FROM profiles WHERE img IS NULL
UNION ALL
SELECT 'watchlist' AS table_name, id AS row_id, 'not_null' AS rule, 'profile_id' AS column_name FROM watchlist WHERE profile_id IS NULL
UNION ALL
SELECT 'watchlist' AS table_name, id AS row_id, 'not_null' AS rule, 'movie_id' AS column_name FROM watchlist WHERE movie_id IS NULL
UNION ALL
SELECT 'watchlist' AS table_name, id AS row_id, 'not_null' AS rule, 'title' AS column_name FROM watchlist WHERE title IS NULL
UNION ALL
SELECT 'admins' AS table_name, id AS row_id, 'not_null' AS rule, 'email' AS column_name FROM admins WHERE email IS NULL
UNION ALL
SELECT 'admins' AS table_name, id AS row_id, 'not_null' AS rule, 'password_hash' AS column_name FROM admins WHERE password_hash IS NULL
UNION ALL
SELECT 'admins' AS table_name, id AS row_id, 'not_null' AS rule, 'name' AS column_name FROM admins WHERE name IS NULL
UNION ALL
SELECT 'videos' AS table_name, id AS row_id, 'not_null' AS rule, 'title' AS column_name FROM videos WHERE title IS NULL
UNION ALL
SELECT 'videos' AS table_name, id AS row_id, 'not_null' AS rule, 'category' AS column_name FROM videos WHERE category IS NULL
UNION ALL
SELECT 'videos' AS table_name, id AS row_id, 'not_null' AS rule, 'uploaded_by' AS column_name FROM videos WHERE uploaded_by IS NULL
UNION ALL
SELECT 'watch_history' AS table_name, id AS row_id, 'not_null' AS rule, 'user_id' AS column_name FROM watch_history WHERE user_id IS NULL
UNION ALL
SELECT 'watch_history' AS table_name, id AS row_id, 'not_null' AS rule, 'profile_id' AS column_name FROM watch_history WHERE profile_id IS NULL
UNION ALL
SELECT 'watch_history' AS table_name, id AS row_id, 'not_null' AS rule, 'video_id' AS column_name FROM watch_history WHERE video_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, id AS row_id, 'not_null' AS rule, 'video_id' AS column_name FROM comments WHERE video_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, id AS row_id, 'not_null' AS rule, 'user_id' AS column_name FROM comments WHERE user_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, id AS row_id, 'not_null' AS rule, 'profile_id' AS column_name FROM comments WHERE profile_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, id AS row_id, 'not_null' AS rule, 'content' AS column_name FROM comments WHERE content IS NULL
UNION ALL
SELECT 'video_analytics' AS table_name, id AS row_id, 'not_null' AS rule, 'video_id' AS column_name FROM video_analytics WHERE video_id IS NULL
UNION ALL
SELECT 'video_analytics' AS table_name, id AS row_id, 'not_null' AS rule, 'date' AS column_name FROM video_analytics WHERE date IS NULL
UNION ALL
SELECT 'live_events' AS table_name, id AS row_id, 'not_null' AS rule, 'title' AS column_name FROM live_events WHERE title IS NULL
UNION ALL
SELECT 'live_events' AS table_name, id AS row_id, 'not_null' AS rule, 'event_date' AS column_name FROM live_events WHERE event_date IS NULL
UNION ALL
SELECT 'live_events' AS table_name, id AS row_id, 'not_null' AS rule, 'created_by' AS column_name FROM live_events WHERE created_by IS NULL
UNION ALL
SELECT 'videos', id, 'check', 'category' FROM videos WHERE category IS NOT NULL AND category NOT IN ('politics', 'world', 'music', 'cars_motos', 'sports', 'travel', 'made_in_cambodia', 'latest', 'events', 'comedy', 'originals', 'community', 'education')
UNION ALL
SELECT 'videos', id, 'check', 'status' FROM videos WHERE status IS NOT NULL AND status NOT IN ('draft', 'published', 'scheduled', 'archived', 'processing')
UNION ALL
SELECT 'videos', id, 'check', 'orientation' FROM videos WHERE orientation IS NOT NULL AND orientation NOT IN ('landscape', 'portrait', 'square')
UNION ALL
SELECT 'admins', id, 'check', 'role' FROM admins WHERE role IS NOT NULL AND role NOT IN ('super_admin', 'admin', 'editor', 'moderator')
UNION ALL
SELECT 'watchlist', id, 'check', 'media_type' FROM watchlist WHERE media_type IS NOT NULL AND media_type NOT IN ('movie', 'tv')
UNION ALL
SELECT 'live_events', id, 'check', 'event_type' FROM live_events WHERE event_type IS NOT NULL AND event_type NOT IN ('concert', 'festival', 'live_show', 'premiere', 'conference', 'sports')
UNION ALL
SELECT 'live_events', id, 'check', 'status' FROM live_events WHERE status IS NOT NULL AND status NOT IN ('upcoming', 'live', 'completed', 'cancelled')
UNION ALL
SELECT 'users', id, 'primary_key', 'id' FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'profiles', id, 'primary_key', 'id' FROM profiles WHERE id IN (SELECT id FROM profiles GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'watchlist', id, 'primary_key', 'id' FROM watchlist WHERE id IN (SELECT id FROM watchlist GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'admins', id, 'primary_key', 'id' FROM admins WHERE id IN (SELECT id FROM admins GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'videos', id, 'primary_key', 'id' FROM videos WHERE id IN (SELECT id FROM videos GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'watch_history', id, 'primary_key', 'id' FROM watch_history WHERE id IN (SELECT id FROM watch_history GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'comments', id, 'primary_key', 'id' FROM comments WHERE id IN (SELECT id FROM comments GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'video_analytics', id, 'primary_key', 'id' FROM video_analytics WHERE id IN (SELECT id FROM video_analytics GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'live_events', id, 'primary_key', 'id' FROM live_events WHERE id IN (SELECT id FROM live_events GROUP BY id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'users', id, 'unique', 'email' FROM users WHERE email IS NOT NULL AND (email) IN (SELECT (email) FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
UNION ALL
SELECT 'admins', id, 'unique', 'email' FROM admins WHERE email IS NOT NULL AND (email) IN (SELECT (email) FROM admins WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
UNION ALL
SELECT 'profiles', id, 'unique', 'user_id,profile_index' FROM profiles WHERE user_id IS NOT NULL AND profile_index IS NOT NULL AND (user_id, profile_index) IN (SELECT (user_id, profile_index) FROM profiles WHERE user_id IS NOT NULL AND profile_index IS NOT NULL GROUP BY user_id, profile_index HAVING COUNT(*) > 1)
UNION ALL
SELECT 'watchlist', id, 'unique', 'profile_id,movie_id' FROM watchlist WHERE profile_id IS NOT NULL AND movie_id IS NOT NULL AND (profile_id, movie_id) IN (SELECT (profile_id, movie_id) FROM watchlist WHERE profile_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY profile_id, movie_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'watch_history', id, 'unique', 'profile_id,video_id' FROM watch_history WHERE profile_id IS NOT NULL AND video_id IS NOT NULL AND (profile_id, video_id) IN (SELECT (profile_id, video_id) FROM watch_history WHERE profile_id IS NOT NULL AND video_id IS NOT NULL GROUP BY profile_id, video_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'video_analytics', id, 'unique', 'video_id,date,region,device_type' FROM video_analytics WHERE video_id IS NOT NULL AND date IS NOT NULL AND region IS NOT NULL AND device_type IS NOT NULL AND (video_id, date, region, device_type) IN (SELECT (video_id, date, region, device_type) FROM video_analytics WHERE video_id IS NOT NULL AND date IS NOT NULL AND region IS NOT NULL AND device_type IS NOT NULL GROUP BY video_id, date, region, device_type HAVING COUNT(*) > 1)

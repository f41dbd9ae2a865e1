-- Tables in loading order; <table>_ok holds the admitted rows that later tables may refer to.
WITH admins_1 AS (SELECT *, CASE WHEN email IS NULL OR password_hash IS NULL OR name IS NULL THEN 'not_null'
    WHEN role NOT IN ('super_admin', 'admin', 'editor', 'moderator') THEN 'check' END AS reason FROM admins),
admins_2 AS (SELECT r.* REPLACE (CASE WHEN r.reason IS NOT NULL THEN r.reason
    WHEN EXISTS (SELECT 1 FROM admins_1 o WHERE o.reason IS NULL AND o.id < r.id AND o.email = r.email) THEN 'unique' END AS reason) FROM admins_1 r),
admins_ok AS (SELECT id FROM admins_2 WHERE reason IS NULL),
users_1 AS (SELECT *, CASE WHEN password_hash IS NULL THEN 'not_null' END AS reason FROM users),
users_2 AS (SELECT r.* REPLACE (CASE WHEN r.reason IS NOT NULL THEN r.reason
    WHEN EXISTS (SELECT 1 FROM users_1 o WHERE o.reason IS NULL AND o.id < r.id AND o.email = r.email) THEN 'unique' END AS reason) FROM users_1 r),
users_ok AS (SELECT id FROM users_2 WHERE reason IS NULL),
profiles_1 AS (SELECT *, CASE WHEN user_id IS NULL OR profile_index IS NULL OR name IS NULL OR img IS NULL THEN 'not_null'
    WHEN (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users_ok)) THEN 'foreign_key' END AS reason FROM profiles),
profiles_2 AS (SELECT r.* REPLACE (CASE WHEN r.reason IS NOT NULL THEN r.reason
    WHEN EXISTS (SELECT 1 FROM profiles_1 o WHERE o.reason IS NULL AND o.id < r.id AND o.user_id = r.user_id AND o.profile_index = r.profile_index) THEN 'unique' END AS reason) FROM profiles_1 r),
profiles_ok AS (SELECT id FROM profiles_2 WHERE reason IS NULL),
videos_1 AS (SELECT *, CASE WHEN title IS NULL OR category IS NULL OR uploaded_by IS NULL THEN 'not_null'
    WHEN category NOT IN ('politics', 'world', 'music', 'cars_motos', 'sports', 'travel', 'made_in_cambodia', 'latest', 'events', 'comedy', 'originals', 'community', 'education') OR status NOT IN ('draft', 'published', 'scheduled', 'archived', 'processing') OR orientation NOT IN ('landscape', 'portrait', 'square') THEN 'check'
    WHEN (uploaded_by IS NOT NULL AND uploaded_by NOT IN (SELECT id FROM admins_ok)) THEN 'foreign_key' END AS reason FROM videos),
videos_2 AS (SELECT * FROM videos_1),
videos_ok AS (SELECT id FROM videos_2 WHERE reason IS NULL),
live_events_1 AS (SELECT *, CASE WHEN title IS NULL OR event_date IS NULL OR created_by IS NULL THEN 'not_null'
    WHEN event_type NOT IN ('concert', 'festival', 'live_show', 'premiere', 'conference', 'sports') OR status NOT IN ('upcoming', 'live', 'completed', 'cancelled') THEN 'check'
    WHEN (created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM admins_ok)) THEN 'foreign_key' END AS reason FROM live_events),
live_events_2 AS (SELECT * FROM live_events_1),
live_events_ok AS (SELECT id FROM live_events_2 WHERE reason IS NULL),
watchlist_1 AS (SELECT *, CASE WHEN profile_id IS NULL OR movie_id IS NULL OR title IS NULL THEN 'not_null'
    WHEN media_type NOT IN ('movie', 'tv') THEN 'check'
    WHEN (profile_id IS NOT NULL AND profile_id NOT IN (SELECT id FROM profiles_ok)) THEN 'foreign_key' END AS reason FROM watchlist),
watchlist_2 AS (SELECT r.* REPLACE (CASE WHEN r.reason IS NOT NULL THEN r.reason
    WHEN EXISTS (SELECT 1 FROM watchlist_1 o WHERE o.reason IS NULL AND o.id < r.id AND o.profile_id = r.profile_id AND o.movie_id = r.movie_id) THEN 'unique' END AS reason) FROM watchlist_1 r),
watchlist_ok AS (SELECT id FROM watchlist_2 WHERE reason IS NULL),
video_analytics_1 AS (SELECT *, CASE WHEN video_id IS NULL OR date IS NULL THEN 'not_null'
    WHEN (video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos_ok)) THEN 'foreign_key' END AS reason FROM video_analytics),
video_analytics_2 AS (SELECT r.* REPLACE (CASE WHEN r.reason IS NOT NULL THEN r.reason
    WHEN EXISTS (SELECT 1 FROM video_analytics_1 o WHERE o.reason IS NULL AND o.id < r.id AND o.video_id = r.video_id AND o.date = r.date AND o.region = r.region AND o.device_type = r.device_type) THEN 'unique' END AS reason) FROM video_analytics_1 r),
video_analytics_ok AS (SELECT id FROM video_analytics_2 WHERE reason IS NULL),
watch_history_1 AS (SELECT *, CASE WHEN user_id IS NULL OR profile_id IS NULL OR video_id IS NULL THEN 'not_null'
    WHEN (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users_ok)) OR (profile_id IS NOT NULL AND profile_id NOT IN (SELECT id FROM profiles_ok)) OR (video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos_ok)) THEN 'foreign_key' END AS reason FROM watch_history),
watch_history_2 AS (SELECT r.* REPLACE (CASE WHEN r.reason IS NOT NULL THEN r.reason
    WHEN EXISTS (SELECT 1 FROM watch_history_1 o WHERE o.reason IS NULL AND o.id < r.id AND o.profile_id = r.profile_id AND o.video_id = r.video_id) THEN 'unique' END AS reason) FROM watch_history_1 r),
watch_history_ok AS (SELECT id FROM watch_history_2 WHERE reason IS NULL),
comments_1 AS (SELECT *, CASE WHEN video_id IS NULL OR user_id IS NULL OR profile_id IS NULL OR content IS NULL THEN 'not_null'
    WHEN (video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos_ok)) OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users_ok)) OR (profile_id IS NOT NULL AND profile_id NOT IN (SELECT id FROM profiles_ok)) THEN 'foreign_key' END AS reason FROM comments),
comments_2 AS (SELECT * FROM comments_1),
comments_ok AS (SELECT id FROM comments_2 WHERE reason IS NULL)
SELECT 'admins' AS table_name, id AS row_id, reason FROM admins_2 WHERE reason IS NOT NULL
UNION ALL SELECT 'users' AS table_name, id AS row_id, reason FROM users_2 WHERE reason IS NOT NULL
UNION ALL SELECT 'profiles' AS table_name, id AS row_id, reason FROM profiles_2 WHERE reason IS NOT NULL
UNION ALL SELECT 'videos' AS table_name, id AS row_id, reason FROM videos_2 WHERE reason IS NOT NULL
UNION ALL SELECT 'live_events' AS table_name, id AS row_id, reason FROM live_events_2 WHERE reason IS NOT NULL
UNION ALL SELECT 'watchlist' AS table_name, id AS row_id, reason FROM watchlist_2 WHERE reason IS NOT NULL
UNION ALL SELECT 'video_analytics' AS table_name, id AS row_id, reason FROM video_analytics_2 WHERE reason IS NOT NULL
UNION ALL SELECT 'watch_history' AS table_name, id AS row_id, reason FROM watch_history_2 WHERE reason IS NOT NULL
UNION ALL SELECT 'comments' AS table_name, id AS row_id, reason FROM comments_2 WHERE reason IS NOT NULL

SELECT 'profiles' AS table_name, id AS row_id, 'user_id' AS column_name, user_id AS missing_value FROM profiles WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'watchlist', id, 'profile_id', profile_id FROM watchlist WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)
UNION ALL SELECT 'videos', id, 'uploaded_by', uploaded_by FROM videos WHERE uploaded_by IS NOT NULL AND uploaded_by NOT IN (SELECT id FROM admins WHERE id IS NOT NULL)
UNION ALL SELECT 'live_events', id, 'created_by', created_by FROM live_events WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM admins WHERE id IS NOT NULL)
UNION ALL SELECT 'video_analytics', id, 'video_id', video_id FROM video_analytics WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos WHERE id IS NOT NULL)
UNION ALL SELECT 'watch_history', id, 'user_id', user_id FROM watch_history WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'watch_history', id, 'profile_id', profile_id FROM watch_history WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)
UNION ALL SELECT 'watch_history', id, 'video_id', video_id FROM watch_history WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos WHERE id IS NOT NULL)
UNION ALL SELECT 'comments', id, 'video_id', video_id FROM comments WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos WHERE id IS NOT NULL)
UNION ALL SELECT 'comments', id, 'user_id', user_id FROM comments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'comments', id, 'profile_id', profile_id FROM comments WHERE profile_id IS NOT NULL AND profile_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)

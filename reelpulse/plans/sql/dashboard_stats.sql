SELECT CAST((SELECT COUNT(*) FROM videos) AS BIGINT) AS total_videos,
       CAST((SELECT COALESCE(SUM(views), 0) FROM videos) AS BIGINT) AS total_views,
       CAST((SELECT COUNT(*) FROM users) AS BIGINT) AS total_users,
       CAST((SELECT COUNT(*) FROM live_events WHERE status IN ('upcoming', 'live')) AS BIGINT) AS active_events,
       CAST((SELECT COALESCE(SUM(views), 0) FROM video_analytics WHERE date = DATE '2025-12-31') AS BIGINT) AS views_today,
       CAST((SELECT COALESCE(SUM(views), 0) FROM video_analytics WHERE date >= DATE '2025-12-24') AS BIGINT) AS weekly_views

SELECT category, CAST(COUNT(*) AS BIGINT) AS video_count, CAST(SUM(views) AS BIGINT) AS total_views
FROM videos WHERE status = 'published' GROUP BY category

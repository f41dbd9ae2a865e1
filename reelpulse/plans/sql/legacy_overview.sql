SELECT CAST(COUNT(DISTINCT v.id) AS BIGINT) AS total_videos,
       CAST(COUNT(DISTINCT v.id) FILTER (WHERE v.status = 'published') AS BIGINT) AS published_videos,
       CAST((SELECT COUNT(DISTINCT id) FROM users) AS BIGINT) AS total_users,
       CAST(SUM(v.views) AS BIGINT) AS total_views
FROM videos v

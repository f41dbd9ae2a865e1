SELECT CAST(COALESCE(SUM(views), 0) AS BIGINT) AS views, CAST(COALESCE(SUM(unique_viewers), 0) AS BIGINT) AS unique_viewers,
       CAST(COALESCE(SUM(watch_time), 0) AS BIGINT) AS watch_time,
       COALESCE(CAST(SUM(completion_rate) AS DOUBLE) / NULLIF(COUNT(completion_rate), 0), 0.0) AS avg_completion
FROM video_analytics WHERE date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'

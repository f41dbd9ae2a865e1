SELECT video_id, date, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(unique_viewers) AS BIGINT) AS unique_viewers,
       CAST(SUM(watch_time) AS BIGINT) AS watch_time, CAST(SUM(completion_rate) AS DOUBLE) / NULLIF(COUNT(completion_rate), 0) AS avg_completion
FROM video_analytics WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY video_id, date

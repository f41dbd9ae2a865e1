SELECT video_id, device_type, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(unique_viewers) AS BIGINT) AS unique_viewers
FROM video_analytics WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY video_id, device_type

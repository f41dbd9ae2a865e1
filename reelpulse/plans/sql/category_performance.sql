SELECT category, CAST(COUNT(*) AS BIGINT) AS video_count, CAST(SUM(views) AS BIGINT) AS total_views,
       CAST(SUM(likes) AS BIGINT) AS total_likes, CAST(SUM(shares) AS BIGINT) AS total_shares,
       CAST(SUM(views) AS DOUBLE) / NULLIF(COUNT(views), 0) AS avg_views,
       CASE WHEN SUM(views) IS NULL OR SUM(views) = 0 THEN NULL
            ELSE CAST((2 * 10000 * (SUM(likes) + SUM(shares)) + SUM(views)) // (2 * SUM(views)) AS DOUBLE) / 100 END AS engagement_rate
FROM videos WHERE status = 'published' GROUP BY category

SELECT date, CAST(SUM(likes) AS BIGINT) AS likes, CAST(SUM(shares) AS BIGINT) AS shares, CAST(SUM(views) AS BIGINT) AS views,
       CASE WHEN SUM(views) = 0 THEN NULL
            ELSE CAST((2 * 10000 * (SUM(likes) + SUM(shares)) + SUM(views)) // (2 * SUM(views)) AS DOUBLE) / 100 END AS engagement_rate
FROM video_analytics WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY date

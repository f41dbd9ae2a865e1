SELECT category, CAST(COALESCE(SUM(views), 0) AS BIGINT) AS views, CAST(COALESCE(SUM(likes), 0) AS BIGINT) AS likes,
       CAST(COALESCE(SUM(shares), 0) AS BIGINT) AS shares,
       CASE WHEN COALESCE(SUM(views), 0) = 0 THEN NULL
            ELSE CAST((2 * 10000 * (COALESCE(SUM(likes), 0) + COALESCE(SUM(shares), 0)) + SUM(views)) // (2 * SUM(views)) AS DOUBLE) / 100 END AS engagement_rate
FROM videos WHERE status = 'published' GROUP BY category

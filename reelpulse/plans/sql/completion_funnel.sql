SELECT video_id,
       CASE WHEN completion_percentage >= 90 THEN '90-100%' WHEN completion_percentage >= 75 THEN '75-90%'
            WHEN completion_percentage >= 50 THEN '50-75%' WHEN completion_percentage >= 25 THEN '25-50%' ELSE '0-25%' END AS band,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM watch_history GROUP BY 1, 2

WITH t AS (SELECT id, title, views, likes, published_at FROM videos
           WHERE status = 'published' AND published_at >= TIMESTAMP '2025-12-24 23:59:59'
           ORDER BY views DESC NULLS LAST, id LIMIT 10),
c AS (SELECT video_id, CAST(SUM(completion_rate) * 100 AS HUGEINT) AS s, COUNT(completion_rate) AS n FROM video_analytics GROUP BY video_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC NULLS LAST, id) AS BIGINT) AS position, id, title, views, likes, published_at,
       CASE WHEN c.n IS NULL OR c.n = 0 THEN NULL ELSE CAST((2 * 100 * c.s + 100 * c.n) // (200 * c.n) AS DOUBLE) / 100 END AS avg_completion
FROM t LEFT JOIN c ON c.video_id = t.id

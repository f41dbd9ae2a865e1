WITH pub AS (SELECT * FROM videos WHERE status = 'published'),
m AS (
  SELECT 'views' AS metric, *, views AS k FROM pub UNION ALL
  SELECT 'likes', *, likes FROM pub UNION ALL
  SELECT 'shares', *, shares FROM pub UNION ALL
  SELECT 'engagement', *, likes + shares FROM pub),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY metric ORDER BY k DESC NULLS LAST, id) AS position FROM m),
c AS (SELECT video_id, SUM(completion_rate) AS s, COUNT(completion_rate) AS n FROM video_analytics GROUP BY video_id)
SELECT metric, CAST(position AS BIGINT) AS position, id, title, title_km, thumbnail_url, category, views, likes, shares,
       comments_count, published_at, duration,
       CASE WHEN views IS NULL OR views = 0 OR likes IS NULL OR shares IS NULL THEN NULL
            ELSE CAST((2 * 10000 * (likes + shares) + views) // (2 * views) AS DOUBLE) / 100 END AS engagement_rate,
       COALESCE(CAST(c.s AS DOUBLE) / NULLIF(c.n, 0), 0.0) AS avg_completion
FROM r LEFT JOIN c ON c.video_id = r.id WHERE position <= 10

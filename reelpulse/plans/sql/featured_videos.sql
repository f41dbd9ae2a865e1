WITH pub AS (SELECT * FROM videos WHERE status = 'published'),
f AS (SELECT ROW_NUMBER() OVER (ORDER BY featured_order ASC NULLS FIRST, created_at DESC, id) AS position, id, title, featured_order, 1 AS tier
      FROM pub WHERE featured),
b AS (SELECT ROW_NUMBER() OVER (ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, id) AS position, id, title, featured_order, 2 AS tier FROM pub)
SELECT CAST(position AS BIGINT) AS position, id, title, featured_order, CAST(tier AS BIGINT) AS tier FROM f WHERE position <= 5
UNION ALL
SELECT CAST(position AS BIGINT), id, title, featured_order, CAST(tier AS BIGINT) FROM b WHERE position <= 5 AND NOT EXISTS (SELECT 1 FROM f)

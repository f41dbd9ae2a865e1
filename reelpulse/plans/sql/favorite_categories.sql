WITH tot AS (SELECT user_id, COUNT(*) AS n FROM watch_history GROUP BY user_id),
c AS (SELECT wh.user_id, v.category, COUNT(*) AS rows FROM watch_history wh JOIN videos v ON v.id = wh.video_id GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rows DESC, category) AS position FROM c)
SELECT r.user_id, CAST(r.position AS BIGINT) AS position, r.category, CAST(r.rows AS BIGINT) AS rows,
       CAST((2 * 100 * r.rows * 10 + tot.n) // (2 * tot.n) AS DOUBLE) / 10 AS percentage
FROM r JOIN tot USING (user_id) WHERE r.position <= 5

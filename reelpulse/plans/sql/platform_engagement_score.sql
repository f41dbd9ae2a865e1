WITH r AS (SELECT * FROM watch_history WHERE CAST(last_watched AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
s AS (SELECT (SELECT COUNT(DISTINCT user_id) FROM r) AS a,
             (SELECT COUNT(DISTINCT r.user_id) FROM r WHERE r.user_id IN (SELECT user_id FROM comments)) AS c,
             (SELECT SUM(completion_percentage) FROM r) AS cs, (SELECT COUNT(completion_percentage) FROM r) AS cn,
             (SELECT COUNT(*) FROM users) AS t),
z AS (SELECT *, CAST(COALESCE(cs, 0) * 100 AS HUGEINT) AS s100, GREATEST(cn, 1) AS n1, GREATEST(a, 1) AS a1, GREATEST(t, 1) AS t1 FROM s)
SELECT CAST(a AS BIGINT) AS active_users, CAST(c AS BIGINT) AS commenters,
       COALESCE(CAST(cs AS DOUBLE) / NULLIF(cn, 0), 0.0) AS avg_completion, CAST(t AS BIGINT) AS total_users,
       CAST(LEAST(100, (2 * (s100 * a1 * t1 + 6000 * c * n1 * t1 + 4000 * n1 * a1 * a1) + 200 * n1 * a1 * t1) // (400 * n1 * a1 * t1)) AS BIGINT) AS score
FROM z

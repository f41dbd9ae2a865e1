WITH a AS (SELECT COUNT(*) AS n, COUNT(DISTINCT user_id) AS u FROM comments
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-12-24' AND DATE '2025-12-31')
SELECT CAST(n AS BIGINT) AS total_comments, CAST(u AS BIGINT) AS commenters,
       CASE WHEN u = 0 THEN 0.0 ELSE CAST((2 * 10 * n + u) // (2 * u) AS DOUBLE) / 10 END AS avg_per_user
FROM a

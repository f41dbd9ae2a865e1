WITH h AS (
  SELECT wh.user_id, COUNT(DISTINCT wh.video_id) AS vw,
         SUM(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration) AS units,
         COUNT(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration) AS n
  FROM watch_history wh LEFT JOIN videos v ON v.id = wh.video_id GROUP BY wh.user_id),
p AS (SELECT user_id, COUNT(*) AS pc FROM profiles GROUP BY user_id),
w AS (SELECT p.user_id, COUNT(*) AS wc FROM watchlist wl JOIN profiles p ON p.id = wl.profile_id GROUP BY p.user_id),
c AS (SELECT user_id, COUNT(*) AS cc FROM comments GROUP BY user_id),
b AS (
  SELECT u.id AS user_id, COALESCE(h.vw, 0) AS vw, COALESCE(h.units, 0) AS units, COALESCE(h.n, 0) AS n,
         COALESCE(p.pc, 0) AS pc, COALESCE(w.wc, 0) AS wc, COALESCE(c.cc, 0) AS cc
  FROM users u LEFT JOIN h ON h.user_id = u.id LEFT JOIN p ON p.user_id = u.id
       LEFT JOIN w ON w.user_id = u.id LEFT JOIN c ON c.user_id = u.id)
SELECT user_id, CAST(vw AS BIGINT) AS videos_watched,
       CAST((2 * units + 10000) // 20000 AS BIGINT) AS watch_seconds,
       CAST((2 * units * 100 + 36000000) // 72000000 AS DOUBLE) / 100 AS watch_hours,
       CAST(CASE WHEN n = 0 THEN 0 ELSE (2 * units + 600000 * n) // (1200000 * n) END AS BIGINT) AS avg_minutes,
       CAST(cc AS BIGINT) AS comments_count, CAST(pc AS BIGINT) AS profiles_count, CAST(wc AS BIGINT) AS watchlist_count,
       CAST(LEAST(100, (2 * (3 * units + 18000000 * vw + 72000000 * cc + 108000000 * pc + 18000000 * wc) + 36000000) // 72000000) AS BIGINT) AS engagement_score
FROM b

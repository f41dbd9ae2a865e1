WITH u AS (
  SELECT wh.user_id, COALESCE(SUM(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration), 0) / 36000000.0 AS hours
  FROM watch_history wh LEFT JOIN videos v ON v.id = wh.video_id
  WHERE CAST(wh.last_watched AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY wh.user_id),
b(bucket, position, lo, hi) AS (VALUES ('0-1h', 1, 0, 1), ('1-5h', 2, 1, 5), ('5-10h', 3, 5, 10), ('10-20h', 4, 10, 20), ('20+h', 5, 20, 1000000000))
SELECT b.bucket, CAST(b.position AS BIGINT) AS position, CAST(COUNT(u.user_id) AS BIGINT) AS users
FROM b LEFT JOIN u ON u.hours >= b.lo AND u.hours < b.hi GROUP BY b.bucket, b.position

-- One page (page 1, 20 rows, newest signups first) of the per-account report.
WITH m AS (
WITH h AS (
  SELECT wh.user_id, COUNT(DISTINCT wh.video_id) AS videos_watched,
         SUM(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration) AS units,
         MAX(wh.last_watched) AS last_active
  FROM watch_history wh LEFT JOIN videos v ON v.id = wh.video_id
  GROUP BY wh.user_id),
p AS (SELECT user_id, COUNT(*) AS profiles_count FROM profiles GROUP BY user_id),
w AS (SELECT p.user_id, COUNT(*) AS watchlist_count FROM watchlist wl JOIN profiles p ON p.id = wl.profile_id GROUP BY p.user_id),
base AS (
  SELECT u.id AS user_id, u.email, u.display_name, u.created_at, u.avatar_url,
         COALESCE(p.profiles_count, 0) AS pc, COALESCE(h.videos_watched, 0) AS vw,
         COALESCE(h.units, 0) AS units, COALESCE(w.watchlist_count, 0) AS wc, h.last_active
  FROM users u LEFT JOIN p ON p.user_id = u.id LEFT JOIN w ON w.user_id = u.id LEFT JOIN h ON h.user_id = u.id),
scored AS (
  SELECT *,
    LEAST(100, (2 * (4 * units + 21600000 * vw + 144000000 * pc + 18000000 * wc) + 36000000) // 72000000) AS score,
    CASE WHEN last_active IS NULL OR last_active < TIMESTAMP '2025-12-01 23:59:59' THEN 'high'
         WHEN last_active < TIMESTAMP '2025-12-17 23:59:59' THEN 'medium' ELSE 'low' END AS risk
  FROM base)
SELECT user_id, email, display_name, created_at,
       CAST(pc AS BIGINT) AS profiles_count, CAST(vw AS BIGINT) AS videos_watched,
       CAST((2 * units * 100 + 36000000) // 72000000 AS DOUBLE) / 100 AS total_watch_hours,
       CAST(0 AS BIGINT) AS comments_count, CAST(wc AS BIGINT) AS watchlist_count, last_active,
       CAST(score AS BIGINT) AS engagement_score, risk AS churn_risk,
       (display_name IS NULL OR avatar_url IS NULL OR pc = 0 OR vw = 0) AS has_issues,
       CAST(TRUNC(date_diff('second', created_at, TIMESTAMP '2025-12-31 23:59:59') / 86400.0) AS BIGINT) AS days_since_signup,
       CASE WHEN score >= 61 AND risk = 'low' THEN 'power_user'
            WHEN score BETWEEN 31 AND 60 THEN 'regular'
            WHEN score BETWEEN 1 AND 30 THEN 'casual'
            WHEN risk = 'high' THEN 'inactive' ELSE 'new' END AS segment
FROM scored

)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, user_id) AS BIGINT) AS position, user_id, email, created_at,
         total_watch_hours, engagement_score, segment,
         CAST(COUNT(*) OVER () AS BIGINT) AS total_count, CAST(CEIL(COUNT(*) OVER () / 20.0) AS BIGINT) AS total_pages
  FROM m) WHERE position <= 20

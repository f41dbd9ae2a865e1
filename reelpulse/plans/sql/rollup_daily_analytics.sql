WITH e AS (SELECT DISTINCT ON (event_id) * FROM playback_events
  ORDER BY event_id, received_at NULLS FIRST, ts NULLS FIRST, user_id NULLS FIRST, profile_id NULLS FIRST, video_id NULLS FIRST, region NULLS FIRST, device_type NULLS FIRST, watch_seconds NULLS FIRST, position NULLS FIRST, duration NULLS FIRST, completion NULLS FIRST, liked NULLS FIRST, shared NULLS FIRST),
g AS (SELECT video_id, CAST(ts AS DATE) AS date, region, device_type, COUNT(*) AS views, COUNT(DISTINCT user_id) AS uv,
             SUM(COALESCE(watch_seconds, 0)) AS wt, CAST(SUM(completion) * 100 AS HUGEINT) AS s100, COUNT(completion) AS n,
             COUNT(*) FILTER (WHERE liked) AS likes, COUNT(*) FILTER (WHERE shared) AS shares
      FROM e GROUP BY 1, 2, 3, 4)
SELECT video_id, date, region, device_type, CAST(views AS BIGINT) AS views, CAST(uv AS BIGINT) AS unique_viewers,
       CAST(wt AS BIGINT) AS watch_time, CAST(wt // views AS BIGINT) AS avg_watch_duration,
       CASE WHEN n = 0 THEN NULL ELSE CAST(CAST((2 * s100 + n) // (2 * n) AS DECIMAL(18, 0)) / 100 AS DECIMAL(5, 2)) END AS completion_rate,
       CAST(likes AS BIGINT) AS likes, CAST(shares AS BIGINT) AS shares
FROM g

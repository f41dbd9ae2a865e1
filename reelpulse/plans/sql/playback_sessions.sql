WITH e AS (SELECT DISTINCT ON (event_id) * FROM playback_events
  ORDER BY event_id, received_at NULLS FIRST, ts NULLS FIRST, user_id NULLS FIRST, profile_id NULLS FIRST, video_id NULLS FIRST, region NULLS FIRST, device_type NULLS FIRST, watch_seconds NULLS FIRST, position NULLS FIRST, duration NULLS FIRST, completion NULLS FIRST, liked NULLS FIRST, shared NULLS FIRST),
g AS (SELECT *, CASE WHEN ts - LAG(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, SUM(begins) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session FROM g)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events, COUNT(DISTINCT video_id) AS videos,
       CAST(SUM(COALESCE(watch_seconds, 0)) AS BIGINT) AS watch_seconds
FROM n GROUP BY user_id, session

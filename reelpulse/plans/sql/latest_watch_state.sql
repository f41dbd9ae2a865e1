WITH e AS (SELECT DISTINCT ON (event_id) * FROM playback_events WHERE profile_id IS NOT NULL
  ORDER BY event_id, received_at NULLS FIRST, ts NULLS FIRST, user_id NULLS FIRST, profile_id NULLS FIRST, video_id NULLS FIRST, region NULLS FIRST, device_type NULLS FIRST, watch_seconds NULLS FIRST, position NULLS FIRST, duration NULLS FIRST, completion NULLS FIRST, liked NULLS FIRST, shared NULLS FIRST),
l AS (SELECT profile_id, video_id, arg_max(struct_pack(user_id := user_id, pos := position, dur := duration, comp := completion, ts := ts), (ts, event_id)) AS s
      FROM e GROUP BY profile_id, video_id),
j AS (SELECT COALESCE(h.profile_id, l.profile_id) AS profile_id, COALESCE(h.video_id, l.video_id) AS video_id, h.*, l.s,
             l.s IS NOT NULL AND (h.last_watched IS NULL OR l.s.ts >= h.last_watched) AS ev
      FROM watch_history h FULL OUTER JOIN l ON l.profile_id = h.profile_id AND l.video_id = h.video_id)
SELECT profile_id, video_id,
       CASE WHEN ev THEN s.user_id ELSE user_id END AS user_id,
       CASE WHEN ev THEN s.pos ELSE watch_position END AS watch_position,
       CASE WHEN ev THEN s.dur ELSE total_duration END AS total_duration,
       CASE WHEN ev THEN s.comp ELSE completion_percentage END AS completion_percentage,
       CASE WHEN ev THEN s.ts ELSE last_watched END AS last_watched,
       CASE WHEN ev THEN 'event' ELSE 'stored' END AS source
FROM j

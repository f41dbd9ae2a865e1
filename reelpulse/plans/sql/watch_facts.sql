SELECT wh.id AS history_id, wh.user_id, wh.profile_id, wh.video_id, v.category, v.duration, wh.completion_percentage, wh.last_watched,
       CAST(CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration AS DOUBLE) / 10000 AS watch_seconds
FROM watch_history wh JOIN videos v ON v.id = wh.video_id

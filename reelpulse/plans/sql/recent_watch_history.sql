SELECT * FROM (
  SELECT wh.user_id, CAST(ROW_NUMBER() OVER (PARTITION BY wh.user_id ORDER BY wh.last_watched DESC, wh.id) AS BIGINT) AS position,
         v.id AS video_id, v.title, v.thumbnail_url, wh.watch_position, wh.completion_percentage, wh.last_watched
  FROM watch_history wh JOIN videos v ON v.id = wh.video_id) t
WHERE position <= 20

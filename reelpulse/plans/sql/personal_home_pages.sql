WITH w AS (SELECT DISTINCT profile_id, video_id FROM watch_history
      WHERE profile_id IS NOT NULL AND video_id IN (SELECT id FROM videos WHERE status = 'published')),
n AS (SELECT video_id, COUNT(*) AS n FROM w GROUP BY video_id),
p AS (SELECT a.video_id, b.video_id AS similar_video_id, COUNT(*) AS shared_viewers
      FROM w a JOIN w b ON a.profile_id = b.profile_id AND a.video_id <> b.video_id GROUP BY ALL),
s AS (SELECT p.*, shared_viewers / (x.n + y.n - shared_viewers) AS similarity
      FROM p JOIN n x ON x.video_id = p.video_id JOIN n y ON y.video_id = p.similar_video_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY video_id ORDER BY similarity DESC, similar_video_id) AS rank FROM s),
h AS (SELECT DISTINCT profile_id, video_id FROM watch_history WHERE profile_id IS NOT NULL),
c AS (SELECT h.profile_id, r.similar_video_id AS video_id, COUNT(*) AS votes, CAST(SUM(r.shared_viewers) AS BIGINT) AS shared_viewers
      FROM h JOIN r ON r.video_id = h.video_id AND r.rank <= 10 GROUP BY ALL),
u AS (SELECT c.* FROM c WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.profile_id = c.profile_id AND h.video_id = c.video_id)),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY profile_id ORDER BY votes DESC, shared_viewers DESC, video_id) AS rank FROM u),
own AS (SELECT profile_id, rank, video_id FROM o WHERE rank <= 18),
viewer AS (SELECT id AS profile_id FROM profiles WHERE is_profile),
latest AS (SELECT * FROM watch_history QUALIFY ROW_NUMBER() OVER (PARTITION BY profile_id, video_id ORDER BY last_watched DESC, id DESC) = 1),
shelf AS (SELECT id AS video_id, ROW_NUMBER() OVER (ORDER BY md5('home' || id), id) AS position FROM videos WHERE status = 'published' QUALIFY position <= 18),
items AS (
  SELECT l.profile_id, 'keep_watching' AS section_key, ROW_NUMBER() OVER (PARTITION BY l.profile_id ORDER BY l.last_watched DESC, l.video_id) AS position,
         l.video_id AS item_ref, v.title, l.completion_percentage AS progress
  FROM latest l JOIN videos v ON v.id = l.video_id AND v.status = 'published'
  WHERE l.completion_percentage IS NULL OR l.completion_percentage < 90
  QUALIFY position <= 18
  UNION ALL SELECT own.profile_id, 'you_may_like', own.rank, own.video_id, v.title, NULL FROM own JOIN videos v ON v.id = own.video_id
  UNION ALL SELECT p.profile_id, 'you_may_like', ROW_NUMBER() OVER (PARTITION BY p.profile_id ORDER BY shelf.position), v.id, v.title, NULL
  FROM viewer p CROSS JOIN shelf JOIN videos v ON v.id = shelf.video_id
  WHERE p.profile_id NOT IN (SELECT profile_id FROM own)
    AND NOT EXISTS (SELECT 1 FROM watch_history x WHERE x.profile_id = p.profile_id AND x.video_id = v.id)
  UNION ALL SELECT profile_id, 'my_list', ROW_NUMBER() OVER (PARTITION BY profile_id ORDER BY added_at DESC, id), CAST(movie_id AS VARCHAR), title, NULL
  FROM watchlist)
SELECT profile_id, section_key, position, item_ref, title, progress FROM items WHERE profile_id IN (SELECT profile_id FROM viewer)

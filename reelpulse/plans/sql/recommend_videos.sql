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
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY profile_id ORDER BY votes DESC, shared_viewers DESC, video_id) AS rank FROM u)
SELECT profile_id, rank, video_id, votes, shared_viewers FROM o WHERE rank <= 18

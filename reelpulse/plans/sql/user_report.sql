WITH hu AS (
  SELECT wh.*, v.title, v.thumbnail_url, v.category, v.id IS NOT NULL AS found,
         CAST(wh.completion_percentage * 100 AS HUGEINT) * v.duration AS units
  FROM watch_history wh LEFT JOIN videos v ON v.id = wh.video_id),
ps AS (
  SELECT p.user_id, p.profile_index, p.id AS profile_id, p.name, p.img,
         CAST(COUNT(DISTINCT hu.video_id) AS BIGINT) AS videos_watched, COALESCE(SUM(hu.units), 0) AS units
  FROM profiles p LEFT JOIN hu ON hu.profile_id = p.id GROUP BY 1, 2, 3, 4, 5),
pl AS (SELECT user_id, list(struct_pack(profile_id := profile_id, profile_index := profile_index, name := name, img := img,
                                        videos_watched := videos_watched, watch_seconds := CAST(units AS DOUBLE) / 10000,
                                        watch_hours := CAST((2 * units * 100 + 36000000) // 72000000 AS DOUBLE) / 100)
                            ORDER BY profile_index) AS profiles FROM ps GROUP BY user_id),
rc AS (SELECT * FROM (SELECT user_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY last_watched DESC, id) AS position,
                             video_id, title, thumbnail_url, watch_position, completion_percentage, last_watched FROM hu WHERE found)
       WHERE position <= 20),
rl AS (SELECT user_id, list(struct_pack(position := CAST(position AS BIGINT), video_id := video_id, title := title, thumbnail_url := thumbnail_url,
                                        watch_position := watch_position, completion_percentage := completion_percentage, last_watched := last_watched)
                            ORDER BY position) AS recent FROM rc GROUP BY user_id),
tot AS (SELECT user_id, COUNT(*) AS n FROM watch_history GROUP BY user_id),
cc AS (SELECT user_id, category, COUNT(*) AS rows FROM hu WHERE found GROUP BY 1, 2),
cr AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rows DESC, category) AS position FROM cc) WHERE position <= 5),
cl AS (SELECT cr.user_id, list(struct_pack(position := CAST(cr.position AS BIGINT), category := cr.category, rows := CAST(cr.rows AS BIGINT),
                                           percentage := CAST((2 * 1000 * cr.rows + tot.n) // (2 * tot.n) AS DOUBLE) / 10)
                               ORDER BY cr.position) AS categories FROM cr JOIN tot USING (user_id) GROUP BY cr.user_id),
cm AS (SELECT user_id, COUNT(*) AS cc, SUM(likes) AS cl FROM comments GROUP BY user_id),
hs AS (SELECT user_id, COUNT(DISTINCT video_id) AS vw, SUM(units) AS units, COUNT(units) AS n FROM hu GROUP BY user_id),
pc AS (SELECT user_id, COUNT(*) AS pc FROM profiles GROUP BY user_id),
wc AS (SELECT p.user_id, COUNT(*) AS wc FROM watchlist w JOIN profiles p ON p.id = w.profile_id GROUP BY p.user_id),
det AS (
  SELECT u.id AS user_id, COALESCE(hs.vw, 0) AS vw, COALESCE(hs.units, 0) AS units, COALESCE(hs.n, 0) AS n,
         COALESCE(cm.cc, 0) AS cc, COALESCE(pc.pc, 0) AS pc, COALESCE(wc.wc, 0) AS wc
  FROM users u LEFT JOIN hs ON hs.user_id = u.id LEFT JOIN cm ON cm.user_id = u.id
       LEFT JOIN pc ON pc.user_id = u.id LEFT JOIN wc ON wc.user_id = u.id)
SELECT u.id AS user_id, u.email, u.display_name, u.phone_number, u.oauth_provider, u.avatar_url, u.created_at,
       COALESCE(pl.profiles, []) AS profiles, COALESCE(rl.recent, []) AS recent, COALESCE(cl.categories, []) AS categories,
       CAST(COALESCE(cm.cc, 0) AS BIGINT) AS comments_count, CAST(COALESCE(cm.cl, 0) AS BIGINT) AS comment_likes,
       struct_pack(videos_watched := CAST(det.vw AS BIGINT),
                   watch_seconds := CAST((2 * det.units + 10000) // 20000 AS BIGINT),
                   watch_hours := CAST((2 * det.units * 100 + 36000000) // 72000000 AS DOUBLE) / 100,
                   avg_minutes := CAST(CASE WHEN det.n = 0 THEN 0 ELSE (2 * det.units + 600000 * det.n) // (1200000 * det.n) END AS BIGINT),
                   comments_count := CAST(det.cc AS BIGINT), profiles_count := CAST(det.pc AS BIGINT),
                   watchlist_count := CAST(det.wc AS BIGINT),
                   engagement_score := CAST(LEAST(100, (2 * (3 * det.units + 18000000 * det.vw + 72000000 * det.cc + 108000000 * det.pc + 18000000 * det.wc) + 36000000) // 72000000) AS BIGINT)) AS detail
FROM users u LEFT JOIN pl ON pl.user_id = u.id LEFT JOIN rl ON rl.user_id = u.id LEFT JOIN cl ON cl.user_id = u.id
     LEFT JOIN cm ON cm.user_id = u.id LEFT JOIN det ON det.user_id = u.id

WITH v AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'published') AS p, COALESCE(SUM(views), 0) AS views,
                  COALESCE(SUM(likes), 0) AS likes, COALESCE(SUM(shares), 0) AS shares, COALESCE(SUM(comments_count), 0) AS comments
           FROM videos)
SELECT CAST(n AS BIGINT) AS total_videos, CAST(p AS BIGINT) AS published_videos, CAST(views AS BIGINT) AS total_views,
       CAST(likes AS BIGINT) AS total_likes, CAST(shares AS BIGINT) AS total_shares, CAST(comments AS BIGINT) AS total_comments,
       CAST((SELECT COUNT(*) FROM users) AS BIGINT) AS total_users,
       CASE WHEN views = 0 THEN 0.0 ELSE CAST((2 * 10000 * (likes + shares) + views) // (2 * views) AS DOUBLE) / 100 END AS engagement_rate
FROM v

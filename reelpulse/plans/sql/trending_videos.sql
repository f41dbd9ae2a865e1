WITH v AS (SELECT upper(region) AS region, video_id,
    COUNT(DISTINCT user_id) FILTER (WHERE ts > TIMESTAMP '2025-12-24 23:59:59') AS viewers,
    COUNT(DISTINCT user_id) FILTER (WHERE ts <= TIMESTAMP '2025-12-24 23:59:59') AS viewers_before
  FROM playback_events WHERE region IS NOT NULL AND ts > TIMESTAMP '2025-12-17 23:59:59' AND ts <= TIMESTAMP '2025-12-31 23:59:59'
    AND video_id IN (SELECT id FROM videos WHERE status = 'published') GROUP BY 1, 2),
r AS (SELECT *, viewers - viewers_before AS growth FROM v)
SELECT region, ROW_NUMBER() OVER (PARTITION BY region ORDER BY growth DESC, viewers DESC, video_id) AS rank, video_id, viewers, viewers_before, growth
FROM r WHERE growth > 0 QUALIFY rank <= 18

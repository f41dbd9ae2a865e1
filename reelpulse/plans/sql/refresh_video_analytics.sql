WITH e AS (SELECT DISTINCT ON (event_id) * FROM playback_events
  ORDER BY event_id, received_at NULLS FIRST, ts NULLS FIRST, user_id NULLS FIRST, profile_id NULLS FIRST, video_id NULLS FIRST, region NULLS FIRST, device_type NULLS FIRST, watch_seconds NULLS FIRST, position NULLS FIRST, duration NULLS FIRST, completion NULLS FIRST, liked NULLS FIRST, shared NULLS FIRST),
cells AS (SELECT video_id, CAST(ts AS DATE) AS date, region, device_type, COUNT(*) AS views, COUNT(DISTINCT user_id) AS uv,
             SUM(COALESCE(watch_seconds, 0)) AS wt, CAST(SUM(completion) * 100 AS HUGEINT) AS s100, COUNT(completion) AS n,
             COUNT(*) FILTER (WHERE liked) AS likes, COUNT(*) FILTER (WHERE shared) AS shares
      FROM e GROUP BY 1, 2, 3, 4),
fresh AS (SELECT video_id, date, region, device_type, CAST(views AS BIGINT) AS views, CAST(uv AS BIGINT) AS unique_viewers,
       CAST(wt AS BIGINT) AS watch_time, CAST(wt // views AS BIGINT) AS avg_watch_duration,
       CASE WHEN n = 0 THEN NULL ELSE CAST(CAST((2 * s100 + n) // (2 * n) AS DECIMAL(18, 0)) / 100 AS DECIMAL(5, 2)) END AS completion_rate,
       CAST(likes AS BIGINT) AS likes, CAST(shares AS BIGINT) AS shares
FROM cells),
merged AS (SELECT video_id, date, views, unique_viewers, watch_time, completion_rate, region, device_type FROM fresh
  UNION ALL SELECT video_id, date, views, unique_viewers, watch_time, completion_rate, region, device_type FROM video_analytics s
  WHERE NOT EXISTS (SELECT 1 FROM fresh n WHERE n.video_id = s.video_id AND n.date = s.date
    AND n.region IS NOT DISTINCT FROM s.region AND n.device_type IS NOT DISTINCT FROM s.device_type)),
a AS (SELECT * FROM merged WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
d AS (SELECT video_id, date, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(unique_viewers) AS BIGINT) AS unique_viewers,
             CAST(SUM(watch_time) AS BIGINT) AS watch_time, CAST(SUM(completion_rate) AS DOUBLE) / NULLIF(COUNT(completion_rate), 0) AS avg_completion
      FROM a GROUP BY video_id, date),
dl AS (SELECT video_id, list(struct_pack(date := date, views := views, unique_viewers := unique_viewers, watch_time := watch_time, avg_completion := avg_completion) ORDER BY date) AS daily FROM d GROUP BY video_id),
g AS (SELECT video_id, region, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(unique_viewers) AS BIGINT) AS unique_viewers FROM a GROUP BY video_id, region),
gl AS (SELECT video_id, list(struct_pack(region := region, views := views, unique_viewers := unique_viewers) ORDER BY views DESC, region ASC NULLS FIRST) AS geo FROM g GROUP BY video_id),
v AS (SELECT video_id, device_type, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(unique_viewers) AS BIGINT) AS unique_viewers FROM a GROUP BY video_id, device_type),
vl AS (SELECT video_id, list(struct_pack(device_type := device_type, views := views, unique_viewers := unique_viewers) ORDER BY views DESC, device_type ASC NULLS FIRST) AS devices FROM v GROUP BY video_id),
f AS (SELECT video_id,
             CASE WHEN completion_percentage >= 90 THEN '90-100%' WHEN completion_percentage >= 75 THEN '75-90%'
                  WHEN completion_percentage >= 50 THEN '50-75%' WHEN completion_percentage >= 25 THEN '25-50%' ELSE '0-25%' END AS band,
             COUNT(*) AS rows FROM watch_history GROUP BY 1, 2),
fl AS (SELECT video_id, list(struct_pack(band := band, rows := CAST(rows AS BIGINT))
                             ORDER BY list_position(['90-100%', '75-90%', '50-75%', '25-50%', '0-25%'], band)) AS funnel FROM f GROUP BY video_id)
SELECT vi.id AS video_id, vi.title, vi.category, vi.status, vi.views,
       COALESCE(dl.daily, []) AS daily, COALESCE(gl.geo, []) AS geo, COALESCE(vl.devices, []) AS devices, COALESCE(fl.funnel, []) AS funnel
FROM videos vi LEFT JOIN dl ON dl.video_id = vi.id LEFT JOIN gl ON gl.video_id = vi.id
     LEFT JOIN vl ON vl.video_id = vi.id LEFT JOIN fl ON fl.video_id = vi.id

WITH a AS (SELECT * FROM video_analytics WHERE date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
d AS (SELECT video_id, date, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(unique_viewers) AS BIGINT) AS unique_viewers,
             CAST(SUM(watch_time) AS BIGINT) AS watch_time, CAST(SUM(completion_rate) AS DOUBLE) / NULLIF(COUNT(completion_rate), 0) AS avg_completion
      FROM a GROUP BY video_id, date),
dl AS (SELECT video_id, list(struct_pack(date := date, views := views, uniqueViewers := unique_viewers, watchTime := watch_time, avgCompletion := avg_completion) ORDER BY date) AS daily FROM d GROUP BY video_id),
g AS (SELECT video_id, region, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(unique_viewers) AS BIGINT) AS unique_viewers FROM a GROUP BY video_id, region),
gl AS (SELECT video_id, list(struct_pack(region := region, views := views, uniqueViewers := unique_viewers) ORDER BY views DESC, region ASC NULLS FIRST) AS geo FROM g GROUP BY video_id),
v AS (SELECT video_id, device_type, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(unique_viewers) AS BIGINT) AS unique_viewers FROM a GROUP BY video_id, device_type),
vl AS (SELECT video_id, list(struct_pack(deviceType := device_type, views := views, uniqueViewers := unique_viewers) ORDER BY views DESC, device_type ASC NULLS FIRST) AS devices FROM v GROUP BY video_id),
f AS (SELECT video_id,
             CASE WHEN completion_percentage >= 90 THEN '90-100%' WHEN completion_percentage >= 75 THEN '75-90%'
                  WHEN completion_percentage >= 50 THEN '50-75%' WHEN completion_percentage >= 25 THEN '25-50%' ELSE '0-25%' END AS band,
             COUNT(*) AS rows FROM watch_history GROUP BY 1, 2),
fl AS (SELECT video_id, list(struct_pack(band := band, rows := CAST(rows AS BIGINT))
                             ORDER BY list_position(['90-100%', '75-90%', '50-75%', '25-50%', '0-25%'], band)) AS funnel FROM f GROUP BY video_id)
SELECT vi.id AS videoId, vi.title, vi.category, vi.status, vi.views,
       COALESCE(dl.daily, []) AS daily, COALESCE(gl.geo, []) AS geo, COALESCE(vl.devices, []) AS devices, COALESCE(fl.funnel, []) AS funnel
FROM videos vi LEFT JOIN dl ON dl.video_id = vi.id LEFT JOIN gl ON gl.video_id = vi.id
     LEFT JOIN vl ON vl.video_id = vi.id LEFT JOIN fl ON fl.video_id = vi.id

SELECT id,
       CASE WHEN aspect_ratio IS NULL OR orientation IS NULL THEN '16:9' ELSE aspect_ratio END AS aspect_ratio,
       CASE WHEN aspect_ratio IS NULL OR orientation IS NULL THEN 'landscape' ELSE orientation END AS orientation,
       (aspect_ratio IS NULL OR orientation IS NULL) AS changed
FROM videos

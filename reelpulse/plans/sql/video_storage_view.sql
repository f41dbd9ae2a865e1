WITH api AS (
  SELECT id, title, featured, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes, COALESCE(shares, 0) AS shares,
         COALESCE(comments_count, 0) AS comments_count, NULLIF(duration, 0) AS duration, NULLIF(file_size, 0) AS file_size,
         NULLIF(featured_order, 0) AS featured_order,
         CASE WHEN tags IS NULL THEN NULL WHEN json_valid(tags) AND json_type(tags) = 'ARRAY' THEN CAST(json(tags) AS VARCHAR[]) ELSE [] END AS tags,
         CASE WHEN subtitles IS NULL THEN NULL WHEN json_valid(subtitles) AND json_type(subtitles) = 'ARRAY' THEN CAST(json(subtitles) AS VARCHAR[]) ELSE [] END AS subtitles
  FROM videos)
SELECT id, title, CAST(to_json(tags) AS VARCHAR) AS tags, CAST(to_json(subtitles) AS VARCHAR) AS subtitles,
       CAST(CASE WHEN featured THEN 1 ELSE 0 END AS INTEGER) AS featured, views, likes, shares, comments_count,
       duration, file_size, featured_order
FROM api

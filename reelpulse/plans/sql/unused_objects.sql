WITH u AS (
  SELECT r2_key AS key FROM videos UNION SELECT r2_thumbnail_key FROM videos
  UNION SELECT replace(u, 'https://media.example.net/', '') FROM (
    SELECT unnest([video_url, thumbnail_url, preview_url]) AS u FROM videos UNION ALL SELECT unnest([banner_url, thumbnail_url]) FROM live_events)
  WHERE u LIKE 'https://media.example.net/%')
SELECT DISTINCT key, CASE WHEN contains(key, '/') THEN split_part(key, '/', 1) || '/' ELSE '' END AS folder, size, uploaded
FROM asset_objects WHERE key NOT IN (SELECT key FROM u WHERE key IS NOT NULL)

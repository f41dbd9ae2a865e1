SELECT id, title, title_km AS title_km, description, description_km AS description_km, thumbnail_url AS thumbnail_url,
       preview_url AS preview_url, video_url AS video_url, r2_key AS r2key, category, subcategory, section,
       NULLIF(duration, 0) AS duration, NULLIF(file_size, 0) AS file_size, resolution, aspect_ratio AS aspect_ratio,
       orientation, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes, COALESCE(shares, 0) AS shares,
       COALESCE(comments_count, 0) AS comments_count, status, featured, NULLIF(featured_order, 0) AS featured_order, badge,
       CASE WHEN tags IS NULL THEN NULL
            WHEN json_valid(tags) AND json_type(tags) = 'ARRAY' THEN CAST(json(tags) AS VARCHAR[]) ELSE [] END AS tags,
       language,
       CASE WHEN subtitles IS NULL THEN NULL
            WHEN json_valid(subtitles) AND json_type(subtitles) = 'ARRAY' THEN CAST(json(subtitles) AS VARCHAR[]) ELSE [] END AS subtitles,
       age_rating AS age_rating, uploaded_by AS uploaded_by, published_at AS published_at, scheduled_at AS scheduled_at,
       created_at AS created_at, updated_at AS updated_at, is_original AS is_original, r2_thumbnail_key AS r2thumbnail_key
FROM videos

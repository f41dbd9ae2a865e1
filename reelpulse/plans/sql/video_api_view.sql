SELECT id, title, title_km AS titleKm, description, description_km AS descriptionKm, thumbnail_url AS thumbnailUrl,
       preview_url AS previewUrl, video_url AS videoUrl, r2_key AS r2Key, category, subcategory, section,
       NULLIF(duration, 0) AS duration, NULLIF(file_size, 0) AS fileSize, resolution, aspect_ratio AS aspectRatio,
       orientation, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes, COALESCE(shares, 0) AS shares,
       COALESCE(comments_count, 0) AS commentsCount, status, featured, NULLIF(featured_order, 0) AS featuredOrder, badge,
       CASE WHEN tags IS NULL THEN NULL
            WHEN json_valid(tags) AND json_type(tags) = 'ARRAY' THEN CAST(json(tags) AS VARCHAR[]) ELSE [] END AS tags,
       language,
       CASE WHEN subtitles IS NULL THEN NULL
            WHEN json_valid(subtitles) AND json_type(subtitles) = 'ARRAY' THEN CAST(json(subtitles) AS VARCHAR[]) ELSE [] END AS subtitles,
       age_rating AS ageRating, uploaded_by AS uploadedBy, published_at AS publishedAt, scheduled_at AS scheduledAt,
       created_at AS createdAt, updated_at AS updatedAt, is_original AS isOriginal, r2_thumbnail_key AS r2ThumbnailKey
FROM videos

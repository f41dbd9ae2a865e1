SELECT id, title, category, status, views, published_at FROM videos
WHERE status = 'published' AND id IN (SELECT video_id FROM comments)

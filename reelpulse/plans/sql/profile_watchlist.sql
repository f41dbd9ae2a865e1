SELECT p.user_id, p.profile_index,
       CAST(ROW_NUMBER() OVER (PARTITION BY w.profile_id ORDER BY w.added_at DESC, w.id) AS BIGINT) AS position,
       w.movie_id, w.title, w.media_type, w.poster_path, w.added_at
FROM watchlist w JOIN profiles p ON p.id = w.profile_id

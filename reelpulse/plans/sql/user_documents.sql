WITH sp AS (
  SELECT user_id, list(struct_pack(id := profile_index, name := name, img := img, isProfile := is_profile,
                                    watchList := CAST([] AS STRUCT(id BIGINT, title VARCHAR)[])) ORDER BY profile_index) AS sub
  FROM profiles GROUP BY user_id)
SELECT u.id AS _id, u.email, COALESCE(sp.sub, []) AS subProfile, u.created_at AS createdAt
FROM users u LEFT JOIN sp ON sp.user_id = u.id

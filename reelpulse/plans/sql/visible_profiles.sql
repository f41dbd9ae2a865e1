SELECT id AS profile_id, user_id, profile_index, name, img, is_profile FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY user_id) AS n FROM profiles) WHERE NOT (n > 5 AND profile_index = 0)

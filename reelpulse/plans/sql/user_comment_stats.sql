SELECT u.id AS user_id, CAST(COUNT(c.id) AS BIGINT) AS comments_count, CAST(COALESCE(SUM(c.likes), 0) AS BIGINT) AS comment_likes
FROM users u LEFT JOIN comments c ON c.user_id = u.id GROUP BY u.id

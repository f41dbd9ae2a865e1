SELECT id AS user_id, email, phone_number, display_name, oauth_provider, created_at FROM users
WHERE (translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%'
       OR translate(phone_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%'
       OR translate(display_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%')
  AND email IS NOT NULL AND oauth_provider IS NULL
  AND CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'

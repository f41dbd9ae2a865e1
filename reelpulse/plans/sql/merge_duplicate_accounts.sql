WITH u AS (SELECT *, NULLIF(lower(regexp_replace(email, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')), '') AS address FROM users),
m AS (SELECT id, CASE WHEN address IS NULL THEN id ELSE FIRST_VALUE(id) OVER (PARTITION BY address ORDER BY created_at, id) END AS owner, created_at, address, email FROM u),
g AS (SELECT owner, COUNT(*) - 1 AS merged_users FROM m GROUP BY owner),
p AS (SELECT p.id, COALESCE(m.owner, p.user_id) AS owner, p.user_id = COALESCE(m.owner, p.user_id) AS own, m.created_at AS since, p.user_id AS old, p.profile_index, p.is_profile,
             COALESCE(g.merged_users, 0) > 0 AS merged
      FROM profiles p LEFT JOIN m ON m.id = p.user_id LEFT JOIN g ON g.owner = m.owner),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY owner, is_profile ORDER BY own DESC, CASE WHEN own THEN NULL ELSE since END, CASE WHEN own THEN '' ELSE old END, profile_index, id) AS nth FROM p),
k AS (SELECT * FROM o WHERE is_profile OR NOT merged OR nth = 1),
gone AS (SELECT id FROM o WHERE NOT is_profile AND merged AND nth > 1),
l AS (SELECT owner, list(id ORDER BY own DESC, CASE WHEN own THEN NULL ELSE since END, CASE WHEN own THEN '' ELSE old END, profile_index, id) AS profile_ids FROM k GROUP BY owner),
h AS (SELECT COALESCE(m.owner, h.user_id) AS owner, COUNT(*) AS n FROM watch_history h LEFT JOIN m ON m.id = h.user_id WHERE h.profile_id NOT IN (SELECT id FROM gone) GROUP BY 1),
c AS (SELECT COALESCE(m.owner, c.user_id) AS owner, COUNT(*) AS n FROM comments c LEFT JOIN m ON m.id = c.user_id WHERE c.profile_id NOT IN (SELECT id FROM gone) GROUP BY 1)
SELECT m.id AS user_id, COALESCE(m.address, m.email) AS email, g.merged_users, COALESCE(l.profile_ids, []) AS profile_ids,
       COALESCE(h.n, 0) AS history_count, COALESCE(c.n, 0) AS comments_count
FROM m JOIN g ON g.owner = m.id LEFT JOIN l ON l.owner = m.id LEFT JOIN h ON h.owner = m.id LEFT JOIN c ON c.owner = m.id
WHERE m.owner = m.id

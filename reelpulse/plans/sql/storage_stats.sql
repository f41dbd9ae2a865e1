WITH o AS (SELECT DISTINCT key, size FROM asset_objects),
p AS (SELECT COUNT(*) FILTER (WHERE starts_with(key, 'videos/')) AS nv, COALESCE(SUM(size) FILTER (WHERE starts_with(key, 'videos/')), 0) AS bv,
             COUNT(*) FILTER (WHERE starts_with(key, 'thumbnails/')) AS nt, COALESCE(SUM(size) FILTER (WHERE starts_with(key, 'thumbnails/')), 0) AS bt FROM o)
SELECT 'videos/' AS prefix, CAST(nv AS BIGINT) AS objects, CAST(bv AS BIGINT) AS bytes FROM p UNION ALL
SELECT 'thumbnails/', CAST(nt AS BIGINT), CAST(bt AS BIGINT) FROM p UNION ALL
SELECT 'total', CAST(nv + nt AS BIGINT), CAST(bv + bt AS BIGINT) FROM p

WITH d(name, slug, nav_order) AS (VALUES ('Home', 'home', 1), ('Politics', 'politics', 2), ('World', 'world', 3), ('Music', 'music', 4),
  ('Cars & Motos', 'cars-motos', 5), ('Sports', 'sports', 6), ('Travel', 'travel', 7), ('Made in Cambodia', 'made-in-cambodia', 8),
  ('Latest', 'latest', 9), ('Events', 'events', 10)),
c AS (SELECT DISTINCT category AS name, replace(category, '_', '-') AS slug FROM videos WHERE category IS NOT NULL),
f AS (SELECT slug, MIN(name) AS name FROM c WHERE name NOT IN (SELECT name FROM d) AND slug NOT IN (SELECT slug FROM d) GROUP BY slug)
SELECT slug, name, CAST(nav_order AS BIGINT) AS nav_order, false AS from_catalog FROM d
UNION ALL SELECT slug, name, NULL, true FROM f

-- Each user's count of open events turns into one viewer while it is above zero; the viewers are then summed over all users.
WITH e AS (SELECT user_id, ts - to_seconds(watch_seconds) AS b, ts AS f FROM playback_events WHERE watch_seconds > 0),
h AS (SELECT user_id, b, f, unnest(generate_series(date_trunc('hour', b), date_trunc('hour', f - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM e),
c AS (SELECT user_id, hour, greatest(b, hour) AS b, least(f, hour + INTERVAL 1 HOUR) AS f FROM h),
d AS (SELECT user_id, hour, b AS moment, 1 AS n FROM c UNION ALL SELECT user_id, hour, f, -1 FROM c),
u AS (SELECT user_id, hour, moment, SUM(n) AS n FROM d GROUP BY ALL),
o AS (SELECT user_id, hour, moment, (SUM(n) OVER (PARTITION BY user_id, hour ORDER BY moment) > 0)::INT AS watching FROM u),
k AS (SELECT hour, moment, watching - COALESCE(LAG(watching) OVER (PARTITION BY user_id, hour ORDER BY moment), 0) AS n FROM o),
a AS (SELECT hour, moment, SUM(SUM(n)) OVER (PARTITION BY hour ORDER BY moment) AS viewers FROM k GROUP BY hour, moment),
p AS (SELECT hour, viewers, moment FROM a QUALIFY ROW_NUMBER() OVER (PARTITION BY hour ORDER BY viewers DESC, moment) = 1),
t AS (SELECT hour, COUNT(DISTINCT user_id) AS viewers FROM c GROUP BY hour)
SELECT p.hour, CAST(p.viewers AS BIGINT) AS peak_viewers, p.moment AS peak_at, t.viewers FROM p JOIN t ON t.hour = p.hour

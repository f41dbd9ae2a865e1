WITH c AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, COUNT(*) AS cohort_size FROM users GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS cohort_month, CAST(date_trunc('month', e.ts) AS DATE) AS active_month, COUNT(DISTINCT u.id) AS active_users
      FROM playback_events e JOIN users u ON u.id = e.user_id AND e.ts >= u.created_at GROUP BY 1, 2)
SELECT cohort_month, active_month, date_diff('month', cohort_month, active_month) AS months_since, cohort_size, active_users,
       CAST((2 * 10000 * active_users + cohort_size) // (2 * cohort_size) AS DECIMAL(18, 0)) / 100 AS retention_pct
FROM a JOIN c USING (cohort_month)

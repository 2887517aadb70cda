WITH $dated_plays,
weeks AS (
  SELECT *, min(week) OVER (PARTITION BY listener_id) AS cohort_week
  FROM (SELECT DISTINCT listener_id, last_day, date_trunc('week', play_date)::DATE AS week FROM dated_plays)
),
grid AS (
  SELECT cohort_week, count(DISTINCT listener_id) AS cohort_size,
    unnest(generate_series(0, (max(last_day) - cohort_week) // 7))::INT AS weeks_since
  FROM weeks GROUP BY cohort_week
)
SELECT g.cohort_week, weeks_since, cohort_size, count(listener_id) AS active_listeners,
  count(listener_id) / cohort_size AS retention
FROM grid g
LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + 7 * weeks_since
GROUP BY g.cohort_week, weeks_since, cohort_size

WITH $dated_plays,
days AS (
  SELECT DISTINCT listener_id, play_date, last_day,
    play_date - (dense_rank() OVER (PARTITION BY listener_id ORDER BY play_date))::INT AS streak
  FROM dated_plays
),
runs AS (
  SELECT listener_id, count(*) AS n, min(play_date) AS first_day, bool_or(play_date = last_day) AS live
  FROM days GROUP BY listener_id, streak
)
SELECT listener_id, sum(n)::INT AS active_days, count(*)::INT AS streaks, max(n)::INT AS longest_days,
  first(first_day ORDER BY n DESC, first_day) AS longest_start,
  coalesce(max(n) FILTER (live), 0)::INT AS current_days
FROM runs GROUP BY listener_id

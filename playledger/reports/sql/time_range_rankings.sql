WITH $dated_plays,
covered AS (
  SELECT *, 'short_term' AS time_range FROM dated_plays WHERE play_date > last_day - 28
  UNION ALL SELECT *, 'medium_term' FROM dated_plays WHERE play_date > last_day - INTERVAL 6 MONTH
  UNION ALL SELECT *, 'long_term' FROM dated_plays
)
SELECT listener_id, time_range, track_id, count(*) AS total_plays,
  (rank() OVER (
    PARTITION BY listener_id, time_range ORDER BY count(*) DESC, max(played_at) DESC, track_id
  ))::INT AS track_rank
FROM covered GROUP BY listener_id, time_range, track_id QUALIFY track_rank <= 50

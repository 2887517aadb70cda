local_plays AS (
  SELECT listener_id, timezone(coalesce(time_zone, 'UTC'), played_at) AS local_time
  FROM fact_play
  LEFT JOIN (
    FROM listeners WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE length(name) > 3)
  ) USING (listener_id)
)

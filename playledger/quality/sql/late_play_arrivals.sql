WITH $dated_plays
SELECT load_date, count(*) AS total_plays, count(*) FILTER (delay >= 2) AS late_plays,
  count(DISTINCT listener_id) FILTER (delay >= 2) AS late_listeners,
  count(DISTINCT play_date) FILTER (delay >= 2) AS days_restated, max(delay)::INT AS max_delay_days
FROM (
  SELECT *, timezone('UTC', ingested_at)::DATE AS load_date, load_date - play_date AS delay
  FROM dated_plays
)
GROUP BY load_date

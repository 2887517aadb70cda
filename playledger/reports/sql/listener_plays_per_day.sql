WITH $local_plays
SELECT *, (rank() OVER (PARTITION BY listener_id ORDER BY total_plays DESC, play_date DESC))::INT AS day_rank
FROM (
  SELECT listener_id, local_time::DATE AS play_date, count(*) AS total_plays FROM local_plays GROUP BY ALL
)

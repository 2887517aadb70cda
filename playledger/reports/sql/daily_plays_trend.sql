WITH $dated_plays,
calendar AS (
  SELECT listener_id,
    unnest(generate_series(min(play_date), max(play_date), INTERVAL 1 DAY))::DATE AS play_date
  FROM dated_plays GROUP BY listener_id
),
series AS (
  SELECT listener_id, play_date, count(track_id) AS total_plays
  FROM calendar LEFT JOIN dated_plays USING (listener_id, play_date) GROUP BY ALL
)
SELECT *, avg(total_plays) OVER (history ROWS 6 PRECEDING) AS week_average,
  (sum(total_plays) OVER history)::BIGINT AS running_plays
FROM series WINDOW history AS (PARTITION BY listener_id ORDER BY play_date)

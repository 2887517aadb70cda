WITH $dated_plays,
span AS (
  SELECT min(play_date) AS first_day,
    greatest(max(play_date), (SELECT timezone('UTC', max(ingested_at))::DATE - 1 FROM fact_play))
      AS final_day
  FROM dated_plays
),
calendar AS (
  SELECT unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS play_date FROM span
),
days AS (
  SELECT play_date, count(track_id) AS total_plays
  FROM calendar LEFT JOIN dated_plays USING (play_date) GROUP BY play_date
),
compared AS (
  SELECT day.play_date, day.total_plays, median(earlier.total_plays)::DOUBLE AS usual_plays
  FROM days day LEFT JOIN days earlier ON day.play_date - earlier.play_date IN (7, 14, 21, 28)
  GROUP BY ALL
)
SELECT *,
  CASE WHEN usual_plays IS NULL THEN 'unknown' WHEN total_plays * 1.5 < usual_plays THEN 'low'
    WHEN total_plays > usual_plays * 1.5 THEN 'high' ELSE 'normal' END AS status
FROM compared

WITH $dated_plays,
counted AS (
  SELECT track_id, track_name, count(*) FILTER (last_day - play_date < 7) AS recent_plays,
    count(*) FILTER (last_day - play_date BETWEEN 7 AND 34) AS earlier_plays,
    recent_plays - earlier_plays / 4 AS growth
  FROM dated_plays JOIN dim_track USING (track_id) GROUP BY track_id, track_name
)
SELECT *, (rank() OVER (ORDER BY growth DESC, track_id))::INT AS trend_rank
FROM counted WHERE growth > 0 QUALIFY trend_rank <= 50

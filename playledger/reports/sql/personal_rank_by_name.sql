SELECT track_name, count(*) AS total_plays,
  rank() OVER (ORDER BY count(*) DESC, max(played_at) DESC, track_name) AS personal_rank
FROM fact_play JOIN dim_track USING (track_id) GROUP BY track_name

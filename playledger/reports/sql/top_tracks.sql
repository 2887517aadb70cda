SELECT track_name, count(*) AS total_plays
FROM fact_play JOIN dim_track USING (track_id)
GROUP BY ALL ORDER BY total_plays DESC, track_name LIMIT 20

WITH $dated_plays
SELECT track_name, count(*) AS total_plays
FROM dated_plays JOIN dim_track USING (track_id) WHERE play_date > last_day - 28
GROUP BY ALL ORDER BY total_plays DESC, track_name LIMIT 10

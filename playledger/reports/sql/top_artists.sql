SELECT artist_name, count(*) AS total_plays
FROM fact_play JOIN bridge_track_artist USING (track_id) JOIN dim_artist USING (artist_id)
GROUP BY ALL ORDER BY total_plays DESC, artist_name LIMIT 10

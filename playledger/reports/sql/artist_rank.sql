SELECT artist_name, count(*) AS total_plays,
  rank() OVER (ORDER BY count(*) DESC, artist_name) AS artist_rank
FROM fact_play JOIN bridge_track_artist USING (track_id) JOIN dim_artist USING (artist_id)
GROUP BY artist_name

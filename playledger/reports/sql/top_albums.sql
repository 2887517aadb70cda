SELECT album_id, album_name, release_date, count(*) AS total_plays,
  count(DISTINCT listener_id) AS listeners, count(DISTINCT track_id) AS tracks_played,
  (rank() OVER (ORDER BY count(*) DESC, album_id))::INT AS album_rank
FROM fact_play JOIN dim_track USING (track_id) JOIN dim_album USING (album_id)
GROUP BY album_id, album_name, release_date QUALIFY album_rank <= 20

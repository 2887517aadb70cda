WITH names AS (
  SELECT listener_id, artist_name, count(*) AS total_plays,
    (rank() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_name))::INT AS artist_rank
  FROM fact_play JOIN bridge_track_artist USING (track_id) JOIN dim_artist USING (artist_id)
  GROUP BY listener_id, artist_name
)
SELECT *,
  total_plays / (SELECT count(*) FROM fact_play f WHERE f.listener_id = names.listener_id) AS play_share
FROM names WHERE artist_rank <= 10

SELECT listener_id, track_id, track_name, count(*) AS total_plays, max(played_at) AS last_played_at,
  (rank() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, max(played_at) DESC, track_id))::INT
    AS personal_rank
FROM fact_play JOIN dim_track USING (track_id) GROUP BY listener_id, track_id, track_name

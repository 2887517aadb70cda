played_tracks AS (
  SELECT track_id, track_name, count(*) AS total_plays, max(played_at) AS last_played_at
  FROM fact_play JOIN dim_track USING (track_id) GROUP BY ALL
)

WITH used AS (
  SELECT *, count(*) OVER (PARTITION BY track_id) AS n
  FROM bridge_track_artist JOIN dim_artist USING (artist_id)
)
SELECT artist_id, artist_name, count(*) FILTER (artist_order = 0) AS lead_plays,
  count(*) FILTER (artist_order IS DISTINCT FROM 0) AS guest_plays, sum(1 / n) AS shared_plays
FROM fact_play JOIN used USING (track_id) GROUP BY artist_id, artist_name

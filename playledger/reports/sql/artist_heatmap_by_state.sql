WITH cells AS (
  SELECT state_code, artist_id, count(*) AS total_plays, count(DISTINCT listener_id) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY state_code) AS state_share
  FROM fact_play JOIN bridge_track_artist USING (track_id) JOIN listeners USING (listener_id)
  WHERE state_code IS NOT NULL GROUP BY state_code, artist_id
)
SELECT *,
  state_share / (sum(total_plays) OVER (PARTITION BY artist_id) / sum(total_plays) OVER ()) AS lift
FROM cells

SELECT relation, missing_id, count(*) AS child_rows
FROM (
  SELECT 'track_album' AS relation, album_id AS missing_id
  FROM dim_track ANTI JOIN dim_album USING (album_id)
  UNION ALL SELECT 'bridge_track', track_id FROM bridge_track_artist ANTI JOIN dim_track USING (track_id)
  UNION ALL
  SELECT 'bridge_artist', artist_id FROM bridge_track_artist ANTI JOIN dim_artist USING (artist_id)
  UNION ALL SELECT 'fact_track', track_id FROM fact_play ANTI JOIN dim_track USING (track_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL

WITH $staged_payloads,
pairs(table_name, id, stored, staged) AS (
  SELECT 'dim_album', album_id, to_json(old), to_json(new)
  FROM dim_album old JOIN latest_albums new USING (album_id)
  UNION ALL
  SELECT 'dim_track', track_id, to_json(old), to_json(new)
  FROM dim_track old JOIN latest_tracks new USING (track_id)
  UNION ALL
  SELECT 'dim_artist', artist_id, to_json(old), to_json(new)
  FROM dim_artist old JOIN latest_artists new USING (artist_id)
)
SELECT table_name, id, column_name, stored ->> column_name AS stored_value,
  staged ->> column_name AS staged_value
FROM (SELECT *, unnest(json_keys(staged)) AS column_name FROM pairs)
WHERE stored_value IS DISTINCT FROM staged_value

WITH staged AS (
  SELECT listener_id, ingested_at AS played_at, track_id, ingested_at,
    '{"played_at": "2000-01-01T00:00:00Z", "track": ' || payload_json || '}' AS payload_json
  FROM stg_top_tracks ANTI JOIN dim_track USING (track_id)
),
$decoded_payloads,
$load_counts
SELECT table_name, rows_before, rows_before + rows_inserted AS rows_after FROM load_counts
WHERE table_name <> 'fact_play'

WITH $current_entries
SELECT listener_id, time_range, rank, track_id, try_cast(payload_json AS JSON) ->> '$.name' AS track_name,
  try_cast(payload_json AS JSON) ->> '$.artists[0].name' AS lead_artist_name, ingested_at
FROM current_entries

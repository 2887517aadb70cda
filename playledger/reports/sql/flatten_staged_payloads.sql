WITH $staged_payloads
SELECT listener_id, played_at, track_id, track_name, duration_ms, explicit, album_id, album_name,
  release_date, release_date_precision, artist_ids, context_type, context_uri
FROM decoded WHERE played_at IS NOT NULL AND track_id <> ''

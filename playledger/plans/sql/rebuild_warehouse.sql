WITH $staged_payloads
SELECT listener_id, played_at, track_id, track_name, album_id, album_name,
  (SELECT count(*) FROM latest_links l WHERE l.track_id = t.track_id) AS artist_count
FROM earliest_plays JOIN latest_tracks t USING (track_id) LEFT JOIN latest_albums USING (album_id)

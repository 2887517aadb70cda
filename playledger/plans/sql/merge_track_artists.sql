WITH $staged_payloads
SELECT * FROM bridge_track_artist ANTI JOIN latest_links USING (track_id, artist_id)
UNION ALL
SELECT * FROM latest_links

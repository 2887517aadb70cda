WITH list_pages AS (FROM top_track_pages),
$list_entries
SELECT * EXCLUDE (payload_json) FROM stg_top_tracks
UNION ALL
SELECT * EXCLUDE (payload_json) FROM list_entries ANTI JOIN stg_top_tracks USING (batch_id, time_range)

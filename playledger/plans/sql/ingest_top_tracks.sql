WITH list_pages AS (FROM top_track_pages),
$list_entries
SELECT * FROM stg_top_tracks
UNION ALL
SELECT * FROM entries_of_sound_batches WHERE batch_id NOT IN (SELECT batch_id FROM stg_top_tracks)

WITH list_pages AS (FROM top_artist_pages),
$list_entries
SELECT listener_id, batch_id, ingested_at, time_range, rank, id AS artist_id, payload_json
FROM entries_of_sound_batches

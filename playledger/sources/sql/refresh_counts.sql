$ingested_plays,
list_pages AS (FROM top_track_pages),
$list_entries,
staged AS (FROM upserted_plays),
$decoded_payloads,
$load_counts,
refresh_counts(table_name, rows_before, rows_after) AS (
  SELECT table_name, rows_before, rows_before + rows_inserted FROM load_counts
  UNION ALL
  SELECT 'stg_recently_played', count(*), (SELECT count(*) FROM upserted_plays)
  FROM stg_recently_played
  UNION ALL
  SELECT 'stg_top_tracks', count(*),
    count(*) + (SELECT count(*) FROM entries_of_sound_batches ANTI JOIN stg_top_tracks USING (batch_id))
  FROM stg_top_tracks
)

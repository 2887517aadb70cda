WITH $play_items,
accepted_plays AS (FROM fetched_plays),
$upserted_plays,
staged AS (
  SELECT listener_id, played_at, track_id, fetched_at AS ingested_at, item::VARCHAR AS payload_json
  FROM accepted_plays
),
$decoded_payloads,
$load_counts
SELECT table_name, rows_before, rows_before + rows_inserted AS rows_after FROM load_counts
UNION ALL
SELECT 'stg_recently_played', count(*), (SELECT count(*) FROM upserted_plays) FROM stg_recently_played

WITH $play_items,
accepted_plays AS (FROM fetched_plays),
$upserted_plays
SELECT * EXCLUDE (payload_json) FROM upserted_plays

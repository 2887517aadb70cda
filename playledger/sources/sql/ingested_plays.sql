$play_items,
accepted_plays AS (
  SELECT * FROM fetched_plays WHERE batch_id NOT IN (SELECT batch_id FROM landed_pages WHERE failed)
),
$upserted_plays

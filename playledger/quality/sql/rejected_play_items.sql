WITH $play_items
SELECT batch_id, page_no, item_pos, listener_id,
  CASE
    WHEN json_type(item) = 'NULL' THEN 'null_item'
    WHEN coalesce(played_at_text, '') = '' THEN 'no_played_at'
    WHEN coalesce(json_type(item, '$.track'), 'NULL') = 'NULL' THEN 'no_track'
    WHEN coalesce(track_id, '') = '' THEN 'no_track_id'
    WHEN played_at IS NULL THEN 'bad_played_at'
  END AS reason,
  played_at_text
FROM play_items WHERE reason IS NOT NULL

WITH $play_items
SELECT batch_id, page_no, item_pos, listener_id, played_at, track_id, context_type, context_uri
FROM fetched_plays

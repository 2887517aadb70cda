WITH $play_items,
batches AS (
  SELECT batch_id, bool_or(failed) AS failed,
    coalesce(sum(len(elements)) FILTER (NOT failed), 0)::BIGINT AS items_fetched
  FROM landed_pages GROUP BY batch_id
)
SELECT b.batch_id, b.failed, b.items_fetched, count(f.track_id) AS rows_processed,
  count(DISTINCT (f.listener_id, f.played_at, f.track_id))
    FILTER (f.track_id IS NOT NULL) AS distinct_plays,
  count(DISTINCT (f.listener_id, f.played_at, f.track_id))
    FILTER (f.track_id IS NOT NULL AND s.track_id IS NULL) AS new_plays
FROM batches b
LEFT JOIN fetched_plays f ON f.batch_id = b.batch_id AND NOT b.failed
LEFT JOIN stg_recently_played s
  ON s.listener_id = f.listener_id AND s.played_at = f.played_at AND s.track_id = f.track_id
GROUP BY ALL

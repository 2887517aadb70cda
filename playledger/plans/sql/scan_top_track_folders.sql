WITH list_pages AS (FROM top_track_pages),
$list_entries
SELECT batch_id, time_range, malformed, len(elements)::INT AS items, count(rank)::INT AS rows_kept,
  max(rank) AS last_rank
FROM landed_lists LEFT JOIN list_entries USING (batch_id, time_range)
WHERE status_code = 200 AND body <> ''
GROUP BY ALL

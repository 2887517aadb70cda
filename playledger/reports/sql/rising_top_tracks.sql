WITH $current_entries,
taken AS (
  FROM current_entries WHERE time_range IN ('short_term', 'long_term')
  QUALIFY count(DISTINCT time_range) OVER (PARTITION BY listener_id) = 2
),
placed AS (
  SELECT listener_id, track_id, min(rank) FILTER (time_range = 'short_term') AS short_rank,
    min(rank) FILTER (time_range = 'long_term') AS long_rank
  FROM taken GROUP BY listener_id, track_id
)
SELECT track_id, count(*) FILTER (long_rank IS NULL) AS rising_listeners,
  count(*) FILTER (short_rank IS NULL) AS fading_listeners,
  count(short_rank + long_rank) AS steady_listeners, min(short_rank) AS best_short_rank
FROM placed GROUP BY track_id

WITH $current_entries,
earlier_entries AS (
  FROM (
    FROM stg_top_tracks
    QUALIFY timezone('UTC', ingested_at)::DATE
      < max(timezone('UTC', ingested_at)::DATE) OVER (PARTITION BY listener_id, time_range)
  )
  QUALIFY rank() OVER (PARTITION BY listener_id, time_range ORDER BY ingested_at DESC, batch_id DESC) = 1
),
now AS (
  SELECT listener_id, time_range, track_id, min(rank) AS current_rank
  FROM current_entries SEMI JOIN earlier_entries USING (listener_id, time_range) GROUP BY ALL
),
earlier AS (
  SELECT listener_id, time_range, track_id, min(rank) AS previous_rank FROM earlier_entries GROUP BY ALL
)
SELECT listener_id, time_range, track_id, current_rank, previous_rank,
  CASE
    WHEN previous_rank IS NULL THEN 'new'
    WHEN current_rank IS NULL THEN 'dropped'
    WHEN current_rank < previous_rank THEN 'up'
    WHEN current_rank > previous_rank THEN 'down'
    ELSE 'same'
  END AS movement
FROM now FULL JOIN earlier USING (listener_id, time_range, track_id)

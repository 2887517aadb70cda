current_entries AS (
  FROM stg_top_tracks
  QUALIFY rank() OVER (PARTITION BY listener_id, time_range ORDER BY ingested_at DESC, batch_id DESC) = 1
)

SELECT listener_id, played_at, track_id,
  CASE
    WHEN f.ingested_at IS NOT NULL THEN 'context_differs'
    WHEN s.ingested_at <= (SELECT max(ingested_at) FROM fact_play) THEN 'missed'
    ELSE 'pending'
  END AS status,
  s.context_type AS staged_type, s.context_uri AS staged_uri,
  f.context_type AS fact_type, f.context_uri AS fact_uri
FROM stg_recently_played s LEFT JOIN fact_play f USING (listener_id, played_at, track_id)
WHERE f.ingested_at IS NULL
  OR s.context_type IS DISTINCT FROM f.context_type OR s.context_uri IS DISTINCT FROM f.context_uri

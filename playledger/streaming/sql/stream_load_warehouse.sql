WITH $staged_payloads,
tracks AS (
  SELECT track_id, track_name, duration_ms FROM dim_track ANTI JOIN latest_tracks USING (track_id)
  UNION ALL SELECT track_id, track_name, duration_ms FROM latest_tracks
),
plays AS (
  SELECT listener_id, played_at, track_id FROM fact_play
  UNION SELECT listener_id, played_at, track_id FROM earliest_plays
)
SELECT track_id, track_name, duration_ms, count(played_at) AS total_plays
FROM tracks LEFT JOIN plays USING (track_id) GROUP BY ALL

SELECT t.batch_id, t.rank, t.listener_id, t.track_id, t.ingested_at,
  count(*) FILTER (f.played_at >= t.ingested_at - INTERVAL 672 HOUR) AS recent_plays,
  max(f.played_at) AS last_played_at
FROM (FROM stg_top_tracks WHERE time_range = 'short_term') t
LEFT JOIN fact_play f
  ON f.listener_id = t.listener_id AND f.track_id = t.track_id AND f.played_at < t.ingested_at
GROUP BY t.batch_id, t.rank, t.listener_id, t.track_id, t.ingested_at

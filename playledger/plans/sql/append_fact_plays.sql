WITH $staged_payloads
SELECT * FROM fact_play
UNION ALL
SELECT *, $trial_run_time
FROM earliest_plays ANTI JOIN fact_play USING (listener_id, played_at, track_id)

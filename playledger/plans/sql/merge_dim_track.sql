WITH $staged_payloads
SELECT * FROM dim_track ANTI JOIN latest_tracks USING (track_id)
UNION ALL
SELECT *, $trial_run_time FROM latest_tracks

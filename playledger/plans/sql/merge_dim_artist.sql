WITH $staged_payloads
SELECT * FROM dim_artist ANTI JOIN latest_artists USING (artist_id)
UNION ALL
SELECT *, $trial_run_time FROM latest_artists

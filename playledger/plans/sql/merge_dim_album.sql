WITH $staged_payloads
SELECT * FROM dim_album ANTI JOIN latest_albums USING (album_id)
UNION ALL
SELECT *, $trial_run_time FROM latest_albums

SELECT artist_id, artist_name,
  coalesce(list(track_id ORDER BY track_id) FILTER (track_id IS NOT NULL), []) AS track_ids,
  count(track_id) AS track_count, count(*) FILTER (artist_order = 0) AS lead_count,
  count(DISTINCT album_id) AS album_count
FROM dim_artist LEFT JOIN (FROM bridge_track_artist JOIN dim_track USING (track_id)) USING (artist_id)
GROUP BY artist_id, artist_name

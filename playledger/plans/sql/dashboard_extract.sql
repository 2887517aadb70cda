WITH $dated_plays,
credits AS (
  SELECT track_id, list(artist_name ORDER BY artist_order NULLS LAST, artist_id) AS names
  FROM bridge_track_artist JOIN dim_artist USING (artist_id) GROUP BY track_id
)
SELECT listener_id, played_at, track_id, play_date, context_type, track_name, duration_ms,
  album_name, release_date, coalesce(names, []) AS artist_names
FROM dated_plays
LEFT JOIN dim_track USING (track_id)
LEFT JOIN dim_album USING (album_id)
LEFT JOIN credits USING (track_id)

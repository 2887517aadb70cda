load_counts(table_name, rows_before, yielded, rows_inserted) AS (
  SELECT 'dim_album', (SELECT count(*) FROM dim_album), (SELECT count(*) FROM latest_albums),
    (SELECT count(*) FROM latest_albums ANTI JOIN dim_album USING (album_id))
  UNION ALL
  SELECT 'dim_track', (SELECT count(*) FROM dim_track), (SELECT count(*) FROM latest_tracks),
    (SELECT count(*) FROM latest_tracks ANTI JOIN dim_track USING (track_id))
  UNION ALL
  SELECT 'dim_artist', (SELECT count(*) FROM dim_artist), (SELECT count(*) FROM latest_artists),
    (SELECT count(*) FROM latest_artists ANTI JOIN dim_artist USING (artist_id))
  UNION ALL
  SELECT 'bridge_track_artist', (SELECT count(*) FROM bridge_track_artist),
    (SELECT count(*) FROM latest_links),
    (SELECT count(*) FROM latest_links ANTI JOIN bridge_track_artist USING (track_id, artist_id))
  UNION ALL
  SELECT 'fact_play', (SELECT count(*) FROM fact_play), (SELECT count(*) FROM earliest_plays),
    (SELECT count(*) FROM earliest_plays ANTI JOIN fact_play USING (listener_id, played_at, track_id))
)

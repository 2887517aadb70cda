WITH sizes(table_name, row_count) AS (
  SELECT 'stg_recently_played', count(*) FROM stg_recently_played
  UNION ALL SELECT 'stg_top_tracks', count(*) FROM stg_top_tracks
  UNION ALL SELECT 'stg_top_artists', 0
  UNION ALL SELECT 'dim_album', count(*) FROM dim_album
  UNION ALL SELECT 'dim_track', count(*) FROM dim_track
  UNION ALL SELECT 'dim_artist', count(*) FROM dim_artist
  UNION ALL SELECT 'bridge_track_artist', count(*) FROM bridge_track_artist
  UNION ALL SELECT 'fact_play', count(*) FROM fact_play
)
SELECT table_name, row_count AS rows_before, row_count AS rows_after FROM sizes

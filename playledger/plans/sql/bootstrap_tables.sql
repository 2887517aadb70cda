SELECT 'stg_recently_played' AS table_name, 'stg' AS area,
  'listener_id,batch_id,ingested_at,played_at,track_id,context_type,context_uri,payload_json'
    AS column_names,
  count(*) AS row_count, false AS created
FROM stg_recently_played
UNION ALL
SELECT 'stg_top_tracks', 'stg',
  'listener_id,batch_id,ingested_at,time_range,rank,track_id,payload_json', count(*), false
FROM stg_top_tracks
UNION ALL
SELECT 'stg_top_artists', 'stg',
  'listener_id,batch_id,ingested_at,time_range,rank,artist_id,payload_json', 0, true
UNION ALL
SELECT 'dim_album', 'dwh',
  'album_id,album_name,release_date,release_date_precision,last_seen_at', count(*), false
FROM dim_album
UNION ALL
SELECT 'dim_track', 'dwh',
  'track_id,track_name,album_id,duration_ms,explicit,track_number,disc_number,is_local,last_seen_at',
  count(*), false
FROM dim_track
UNION ALL
SELECT 'dim_artist', 'dwh', 'artist_id,artist_name,last_seen_at', count(*), false FROM dim_artist
UNION ALL
SELECT 'bridge_track_artist', 'dwh', 'track_id,artist_id,artist_order', count(*), false
FROM bridge_track_artist
UNION ALL
SELECT 'fact_play', 'dwh',
  'listener_id,played_at,track_id,context_type,context_uri,ingested_at', count(*), false
FROM fact_play

WITH keys(table_name, n) AS (
  SELECT 'play_pages', count(*) FROM play_pages GROUP BY batch_id, page_no
  UNION ALL SELECT 'top_track_pages', count(*) FROM top_track_pages GROUP BY batch_id, time_range
  UNION ALL SELECT 'stg_recently_played', count(*) FROM stg_recently_played
    GROUP BY listener_id, played_at, track_id
  UNION ALL SELECT 'stg_top_tracks', count(*) FROM stg_top_tracks
    GROUP BY listener_id, time_range, rank, track_id, ingested_at
  UNION ALL SELECT 'dim_album', count(*) FROM dim_album GROUP BY album_id
  UNION ALL SELECT 'dim_track', count(*) FROM dim_track GROUP BY track_id
  UNION ALL SELECT 'dim_artist', count(*) FROM dim_artist GROUP BY artist_id
  UNION ALL SELECT 'bridge_track_artist', count(*) FROM bridge_track_artist GROUP BY track_id, artist_id
  UNION ALL SELECT 'fact_play', count(*) FROM fact_play GROUP BY listener_id, played_at, track_id
  UNION ALL SELECT unnest([
    'play_pages', 'top_track_pages', 'stg_recently_played', 'stg_top_tracks', 'dim_album',
    'dim_track', 'dim_artist', 'bridge_track_artist', 'fact_play'
  ]), 0
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) FILTER (n > 0) AS distinct_keys,
  count(*) FILTER (n > 1) AS repeated_keys, max(n) <= 1 AS passed
FROM keys GROUP BY table_name

WITH names(table_name) AS (
  VALUES ('play_pages'), ('top_track_pages'), ('top_artist_pages'), ('stg_recently_played'),
    ('stg_top_tracks'), ('fact_play')
),
owners AS (
  SELECT 'play_pages' AS table_name, listener_id FROM play_pages
  UNION ALL SELECT 'top_track_pages', listener_id FROM top_track_pages
  UNION ALL SELECT 'top_artist_pages', listener_id FROM top_artist_pages
  UNION ALL SELECT 'stg_recently_played', listener_id FROM stg_recently_played
  UNION ALL SELECT 'stg_top_tracks', listener_id FROM stg_top_tracks
  UNION ALL SELECT 'fact_play', listener_id FROM fact_play
),
judged AS (SELECT *, listener_id NOT IN (SELECT listener_id FROM listeners) AS closed FROM owners)
SELECT table_name, count(listener_id) AS rows_before,
  count(listener_id) FILTER (closed) AS rows_erased,
  count(DISTINCT listener_id) FILTER (closed) AS listeners_erased,
  rows_before - rows_erased AS rows_after
FROM names LEFT JOIN judged USING (table_name) GROUP BY table_name

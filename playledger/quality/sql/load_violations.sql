WITH $staged_payloads,
judged AS (
  SELECT listener_id, staged_at, staged_track,
    CASE WHEN coalesce(played_at_text, '') = '' OR coalesce(track_id, '') = '' THEN ['no_key'] ELSE [
      CASE WHEN played_at IS NULL THEN 'bad_played_at' END,
      CASE WHEN track_name IS NULL THEN 'no_track_name' END,
      CASE WHEN album_id = '' THEN 'empty_album_id' END,
      CASE WHEN album_id <> '' AND album_name IS NULL THEN 'no_album_name' END,
      CASE WHEN album_id <> '' AND (release_text = '' OR (release_text IS NOT NULL
        AND release_date_precision = 'day' AND release_date IS NULL)) THEN 'bad_release_date' END,
      CASE WHEN len([a FOR a IN artists IF (a ->> '$.id') <> '' AND (a ->> '$.name') IS NULL]) > 0
        THEN 'no_artist_name' END,
      CASE WHEN 'NULL' IN (json_type(item, '$.track.album'), json_type(item, '$.track.artists'))
        OR len([a FOR a IN artists IF json_type(a) = 'NULL']) > 0 THEN 'null_member' END
    ] END AS rules
  FROM decoded
)
SELECT * FROM (
  SELECT listener_id, staged_at AS played_at, staged_track AS track_id, unnest(rules) AS rule FROM judged
)
WHERE rule IS NOT NULL

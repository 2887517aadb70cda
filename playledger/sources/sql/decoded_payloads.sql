payloads AS (
  SELECT listener_id, played_at AS staged_at, track_id AS staged_track, ingested_at,
    row_number() OVER (ORDER BY staged.played_at, staged.track_id, listener_id) AS sighting,
    CASE WHEN json_type(payload_json) = 'VARCHAR' THEN payload_json ->> '$'
      ELSE payload_json END AS item
  FROM staged
),
decoded AS (
  SELECT *,
    item ->> '$.played_at' AS played_at_text,
    $played_instant AS played_at,
    item ->> '$.track.id' AS track_id,
    item ->> '$.track.name' AS track_name,
    (item ->> '$.track.duration_ms')::INT AS duration_ms,
    (item ->> '$.track.explicit')::BOOLEAN AS explicit,
    (item ->> '$.track.track_number')::INT AS track_number,
    (item ->> '$.track.disc_number')::INT AS disc_number,
    (item ->> '$.track.is_local')::BOOLEAN AS is_local,
    item ->> '$.track.album.id' AS album_id,
    item ->> '$.track.album.name' AS album_name,
    item ->> '$.track.album.release_date' AS release_text,
    item ->> '$.track.album.release_date_precision' AS release_date_precision,
    CASE WHEN release_date_precision = 'day' AND regexp_full_match(release_text, '\d{4}-\d{2}-\d{2}')
      THEN try_cast(release_text AS DATE) END AS release_date,
    coalesce(json_extract(item, '$.track.artists[*]'), []) AS artists,
    [artist ->> '$.id' FOR artist IN artists IF (artist ->> '$.id') <> ''] AS artist_ids,
    item ->> '$.context.type' AS context_type,
    item ->> '$.context.uri' AS context_uri
  FROM payloads
),
usable AS (
  SELECT *, album_id <> '' AND album_name IS NOT NULL AS has_album FROM decoded
  WHERE played_at IS NOT NULL AND track_id <> '' AND track_name IS NOT NULL
),
mentions AS (
  SELECT sighting, track_id, (n - 1)::INT AS artist_order,
    artist ->> '$.id' AS artist_id, artist ->> '$.name' AS artist_name
  FROM (SELECT *, unnest(artists) AS artist, generate_subscripts(artists, 1) AS n FROM usable)
  WHERE artist_id <> '' AND artist_name IS NOT NULL
),
latest_albums AS (
  SELECT DISTINCT ON (album_id) album_id, album_name, release_date, release_date_precision
  FROM usable WHERE has_album ORDER BY sighting DESC
),
latest_tracks AS (
  SELECT DISTINCT ON (track_id) track_id, track_name,
    CASE WHEN has_album THEN album_id END AS album_id,
    duration_ms, explicit, track_number, disc_number, is_local
  FROM usable ORDER BY sighting DESC
),
latest_artists AS (
  SELECT DISTINCT ON (artist_id) artist_id, artist_name
  FROM mentions ORDER BY sighting DESC, artist_order DESC
),
latest_links AS (
  SELECT DISTINCT ON (track_id, artist_id) track_id, artist_id, artist_order
  FROM mentions ORDER BY sighting DESC, artist_order DESC
),
earliest_plays AS (
  SELECT DISTINCT ON (listener_id, played_at, track_id)
    listener_id, played_at, track_id, context_type, context_uri
  FROM usable ORDER BY sighting
)

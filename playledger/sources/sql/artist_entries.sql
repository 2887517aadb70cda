list_pages AS (FROM top_artist_pages),
$list_entries,
artist_entries AS (
  SELECT listener_id, batch_id, ingested_at, time_range, rank, id AS artist_id,
    row_number() OVER (ORDER BY ingested_at, batch_id, time_range, rank) AS listing,
    payload_json ->> '$.name' AS artist_name,
    (payload_json ->> '$.popularity')::INT AS popularity,
    (payload_json ->> '$.followers.total')::BIGINT AS followers,
    (payload_json -> '$.genres')::VARCHAR[] AS genres
  FROM entries_of_sound_batches
),
artist_profiles AS (
  SELECT artist_id, arg_max(artist_name, listing) AS artist_name,
    arg_max(popularity, listing) AS popularity, arg_max(followers, listing) AS followers,
    arg_max(followers, listing) - arg_min(followers, listing) AS followers_gained,
    coalesce(list_sort([g FOR g IN list_distinct(arg_max(genres, listing)) IF g <> '']), []) AS genres,
    count(*) AS listings, max(ingested_at) AS last_listed_at
  FROM artist_entries GROUP BY artist_id
)

WITH $artist_entries
SELECT listener_id, time_range, rank, artist_id, artist_name, popularity, followers, ingested_at
FROM artist_entries
QUALIFY rank() OVER (PARTITION BY listener_id, time_range ORDER BY ingested_at DESC, batch_id DESC) = 1

SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT a.track_id) AS shared_tracks,
  count(played_at) AS total_plays, max(played_at) AS last_played_at
FROM bridge_track_artist a
JOIN bridge_track_artist b ON a.track_id = b.track_id AND a.artist_id < b.artist_id
LEFT JOIN fact_play f ON f.track_id = a.track_id
GROUP BY ALL

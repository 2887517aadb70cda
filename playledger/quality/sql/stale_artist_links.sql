WITH $staged_payloads,
newest AS (
  SELECT DISTINCT ON (track_id) track_id, artist_ids FROM usable
  WHERE len(artist_ids) > 0 ORDER BY sighting DESC
)
SELECT track_id, artist_id, artist_order,
  (SELECT count(*) FROM fact_play f WHERE f.track_id = b.track_id) AS credited_plays
FROM bridge_track_artist b JOIN newest USING (track_id)
WHERE NOT list_contains(artist_ids, artist_id)

WITH RECURSIVE $neighbours,
most_played AS (
  SELECT artist_id FROM fact_play JOIN bridge_track_artist USING (track_id)
  GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 1
),
reached(artist_id, hops, via_artist_id) USING KEY (artist_id) AS (
  SELECT artist_id, 0, NULL::VARCHAR FROM most_played
  UNION ALL
  SELECT neighbour, min(hops) + 1, min(artist_id)
  FROM reached JOIN neighbours USING (artist_id)
  WHERE neighbour NOT IN (SELECT artist_id FROM recurring.reached)
  GROUP BY neighbour
)
SELECT * FROM (SELECT DISTINCT artist_id FROM bridge_track_artist) LEFT JOIN reached USING (artist_id)

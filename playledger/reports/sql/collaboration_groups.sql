WITH RECURSIVE $neighbours,
reaches(artist_id, origin) AS (
  SELECT artist_id, artist_id FROM bridge_track_artist
  UNION
  SELECT neighbour, origin FROM reaches JOIN neighbours USING (artist_id) WHERE origin < neighbour
)
SELECT artist_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reaches GROUP BY artist_id

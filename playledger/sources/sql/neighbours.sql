neighbours AS (
  SELECT DISTINCT a.artist_id, b.artist_id AS neighbour
  FROM bridge_track_artist a JOIN bridge_track_artist b USING (track_id)
)

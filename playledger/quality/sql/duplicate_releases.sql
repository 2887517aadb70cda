WITH leads AS (
  SELECT DISTINCT ON (track_id) track_id, artist_id AS lead_artist_id
  FROM bridge_track_artist ORDER BY artist_order NULLS LAST, artist_id
),
releases AS (
  SELECT track_id, track_name, lead_artist_id, count(played_at) AS total_plays
  FROM dim_track JOIN leads USING (track_id) LEFT JOIN fact_play USING (track_id)
  WHERE trim(track_name, ' ') <> '' GROUP BY ALL
)
SELECT *, first(track_id) OVER (song ORDER BY total_plays DESC, track_id) AS main_track_id,
  count(*) OVER song AS releases, (sum(total_plays) OVER song)::BIGINT AS song_plays
FROM releases
WINDOW song AS (PARTITION BY lead_artist_id, upper(nfc_normalize(trim(track_name, ' '))))
QUALIFY count(*) OVER song > 1

WITH $ordered_plays,
pairs(track_id, next_track_id, transitions) AS (
  SELECT previous_track, track_id, count(*) FROM ordered_plays
  WHERE NOT opens AND previous_track <> track_id GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY track_id) AS next_share,
  (rank() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id))::INT AS next_rank
FROM pairs QUALIFY next_rank <= 5

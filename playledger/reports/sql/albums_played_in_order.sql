WITH $ordered_plays
SELECT origin.album_id, count(*) AS moves,
  count(*) FILTER (target.album_id = origin.album_id) AS moves_within,
  count(*) FILTER (
    target.album_id = origin.album_id AND CASE coalesce(target.disc_number, 1) - coalesce(origin.disc_number, 1)
      WHEN 0 THEN target.track_number = origin.track_number + 1
      WHEN 1 THEN target.track_number = 1 END
  ) AS moves_in_order,
  moves_in_order / moves AS in_order_share
FROM ordered_plays play
JOIN dim_track origin ON origin.track_id = play.previous_track
LEFT JOIN dim_track target ON target.track_id = play.track_id
WHERE NOT opens AND play.previous_track <> play.track_id AND origin.album_id IS NOT NULL
GROUP BY origin.album_id

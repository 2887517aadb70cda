WITH $dated_plays
SELECT play_date, count(*) AS total_plays, count(DISTINCT listener_id) AS listeners,
  count(DISTINCT track_id) AS tracks, min(played_at) AS first_played_at,
  max(played_at) AS last_played_at
FROM dated_plays GROUP BY play_date

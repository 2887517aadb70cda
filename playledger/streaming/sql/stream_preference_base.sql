SELECT listener_id, track_id, count(*) AS total_plays, min(played_at) AS first_played_at,
  max(played_at) AS last_played_at
FROM fact_play GROUP BY ALL

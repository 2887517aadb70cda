ordered_plays AS (
  SELECT *, lag(track_id) OVER history AS previous_track,
    coalesce(epoch_us(played_at) - epoch_us(lag(played_at) OVER history) > 1800000000, true) AS opens
  FROM fact_play
  WINDOW history AS (PARTITION BY listener_id ORDER BY played_at, track_id)
),
sessions AS (
  SELECT listener_id, session_no, min(played_at) AS started_at, max(played_at) AS ended_at,
    count(*) AS total_plays, count(DISTINCT track_id) AS tracks,
    first(track_id ORDER BY played_at, track_id) AS first_track_id
  FROM (
    SELECT *,
      (sum(opens::INT) OVER (PARTITION BY listener_id ORDER BY played_at, track_id))::INT AS session_no
    FROM ordered_plays
  )
  GROUP BY listener_id, session_no
)

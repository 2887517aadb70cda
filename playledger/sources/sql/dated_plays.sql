dated_plays AS (
  SELECT *, timezone('UTC', played_at)::DATE AS play_date,
    max(timezone('UTC', played_at)::DATE) OVER () AS last_day
  FROM fact_play
)

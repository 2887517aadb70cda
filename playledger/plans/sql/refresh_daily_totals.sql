WITH $staged_payloads,
facts AS (
  SELECT played_at, track_id, 1 AS given FROM fact_play
  UNION ALL
  SELECT played_at, track_id, 0
  FROM earliest_plays ANTI JOIN fact_play USING (listener_id, played_at, track_id)
),
track_days AS (
  SELECT timezone('UTC', played_at)::DATE AS play_date, track_id, count(*) AS plays,
    sum(given) AS given
  FROM facts GROUP BY ALL
)
SELECT play_date, sum(given)::BIGINT AS plays_before, sum(plays)::BIGINT AS total_plays,
  count(*) AS tracks, first(track_id ORDER BY plays DESC, track_id) AS top_track_id,
  total_plays > plays_before AS restated
FROM track_days GROUP BY play_date

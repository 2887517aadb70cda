WITH $dated_plays,
recent AS (
  FROM dated_plays JOIN listeners USING (listener_id)
  WHERE play_date > last_day - 28 AND state_code IS NOT NULL
),
personal AS (
  SELECT listener_id, track_id, state_code, count(*) AS listener_plays,
    (rank() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, max(played_at) DESC, track_id))::INT
      AS personal_rank
  FROM recent GROUP BY listener_id, track_id, state_code QUALIFY personal_rank <= 10
),
regional AS (
  SELECT state_code, track_id, count(*) AS state_plays,
    (rank() OVER (PARTITION BY state_code ORDER BY count(*) DESC))::INT AS state_rank
  FROM recent GROUP BY state_code, track_id
)
SELECT * FROM personal JOIN regional USING (state_code, track_id)

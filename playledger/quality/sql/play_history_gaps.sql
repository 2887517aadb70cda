WITH $ingested_plays,
runs AS (
  SELECT listener_id, min(played_at) AS fetched_from, max(played_at) AS fetched_until
  FROM accepted_plays GROUP BY listener_id, batch_id
),
judged AS (
  SELECT DISTINCT listener_id,
    greatest(
      (SELECT max(played_at) FROM fact_play f WHERE f.listener_id = run.listener_id),
      (SELECT max(played_at) FROM stg_recently_played s WHERE s.listener_id = run.listener_id),
      (
        SELECT max(fetched_until) FROM runs other
        WHERE other.listener_id = run.listener_id AND other.fetched_from < run.fetched_from
      )
    ) AS known_until,
    fetched_from
  FROM runs run
)
SELECT *, (epoch_us(fetched_from) - epoch_us(known_until)) / 3600e6 AS gap_hours
FROM judged WHERE fetched_from > known_until

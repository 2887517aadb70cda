WITH snapshots AS (
  SELECT listener_id, time_range, ingested_at, batch_id, count(*) AS row_count,
    list((rank, track_id) ORDER BY rank, track_id) AS content
  FROM stg_top_tracks GROUP BY listener_id, time_range, ingested_at, batch_id
)
SELECT listener_id, time_range, ingested_at, batch_id,
  first_value(batch_id) OVER alike AS original_batch_id, row_count
FROM snapshots
WINDOW alike AS (
  PARTITION BY listener_id, time_range, timezone('UTC', ingested_at)::DATE, content
  ORDER BY ingested_at, batch_id
)
QUALIFY row_number() OVER alike > 1

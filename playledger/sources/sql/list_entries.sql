landed_lists AS (
  SELECT *,
    $page_columns
  FROM (SELECT DISTINCT * FROM list_pages)
),
list_entries AS (
  SELECT listener_id, batch_id, fetched_at AS ingested_at, time_range, n::INT AS rank,
    element ->> '$.id' AS id, element::VARCHAR AS payload_json
  FROM (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS n
    FROM landed_lists WHERE NOT failed
  )
  WHERE id <> ''
),
entries_of_sound_batches AS (
  SELECT * FROM list_entries WHERE batch_id NOT IN (SELECT batch_id FROM landed_lists WHERE failed)
)

landed_pages AS (
  SELECT *,
    $page_columns
  FROM (SELECT DISTINCT * FROM play_pages)
),
play_items AS (
  SELECT batch_id, page_no, listener_id, fetched_at, (n - 1)::INT AS item_pos, item,
    item ->> '$.played_at' AS played_at_text,
    $played_instant AS played_at,
    item ->> '$.track.id' AS track_id,
    item ->> '$.context.type' AS context_type,
    item ->> '$.context.uri' AS context_uri
  FROM (
    SELECT *, unnest(elements) AS item, generate_subscripts(elements, 1) AS n
    FROM landed_pages WHERE NOT failed
  )
),
fetched_plays AS (SELECT * FROM play_items WHERE played_at IS NOT NULL AND track_id <> '')

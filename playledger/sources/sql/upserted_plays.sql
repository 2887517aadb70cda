fetch_order AS (
  SELECT *, row_number() OVER (ORDER BY fetched_at, batch_id, page_no, item_pos) AS fetch_no
  FROM accepted_plays
),
upserted_plays AS (
  SELECT listener_id,
    first(batch_id ORDER BY fetch_no) AS batch_id,
    first(ingested_at ORDER BY fetch_no) AS ingested_at,
    played_at, track_id,
    last(context_type ORDER BY fetch_no) AS context_type,
    last(context_uri ORDER BY fetch_no) AS context_uri,
    last(payload_json ORDER BY fetch_no) AS payload_json
  FROM (
    SELECT *, 0 AS fetch_no FROM stg_recently_played
    UNION ALL BY NAME
    SELECT *, fetched_at AS ingested_at, item::VARCHAR AS payload_json FROM fetch_order
  )
  GROUP BY listener_id, played_at, track_id
)

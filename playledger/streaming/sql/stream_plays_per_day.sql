WITH $play_items
SELECT timezone('UTC', played_at)::DATE AS play_date,
  count(DISTINCT (listener_id, played_at, track_id)) AS total_plays
FROM fetched_plays GROUP BY play_date

WITH landed AS (
  SELECT 'play_pages' AS feed, *, count(*) AS copies FROM play_pages GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'top_track_pages' AS feed, *, count(*) AS copies FROM top_track_pages GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'top_artist_pages' AS feed, *, count(*) AS copies FROM top_artist_pages GROUP BY ALL
),
judged AS (
  SELECT *,
    $page_columns
  FROM landed
)
SELECT feed, timezone('UTC', fetched_at)::DATE AS fetch_date, count(DISTINCT batch_id) AS runs,
  count(DISTINCT batch_id) FILTER (failed) AS failed_runs, count(*) AS pages,
  count(*) FILTER (status_code <> 200) AS refused_pages,
  count(*) FILTER (status_code = 200 AND malformed) AS malformed_pages,
  sum(copies - 1)::BIGINT AS surplus_copies
FROM judged GROUP BY feed, fetch_date

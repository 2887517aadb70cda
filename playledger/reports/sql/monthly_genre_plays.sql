WITH $artist_entries,
$dated_plays,
track_genres AS (
  SELECT DISTINCT track_id, unnest(genres) AS genre
  FROM bridge_track_artist JOIN artist_profiles USING (artist_id)
),
monthly_plays AS (
  SELECT track_id, date_trunc('month', play_date)::DATE AS month_start,
    count(*) OVER (PARTITION BY month_start) AS month_plays
  FROM dated_plays
)
SELECT month_start, genre, count(*) AS total_plays, count(DISTINCT track_id) AS tracks,
  count(*) / month_plays AS play_share
FROM monthly_plays LEFT JOIN track_genres USING (track_id)
GROUP BY month_start, genre, month_plays

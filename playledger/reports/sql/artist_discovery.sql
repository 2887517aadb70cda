WITH $dated_plays,
heard AS (
  SELECT *, min(month_start) OVER (PARTITION BY listener_id, artist_id) AS first_month
  FROM (
    SELECT DISTINCT listener_id, artist_id, date_trunc('month', play_date)::DATE AS month_start
    FROM dated_plays JOIN bridge_track_artist USING (track_id)
  )
),
months AS (
  SELECT listener_id, month_start, count(*) AS artists_heard,
    count(*) FILTER (month_start = first_month) AS new_artists
  FROM heard GROUP BY listener_id, month_start
)
SELECT *, (sum(new_artists) OVER (PARTITION BY listener_id ORDER BY month_start))::BIGINT AS known_artists
FROM months

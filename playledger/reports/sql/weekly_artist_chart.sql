WITH $dated_plays,
ranked AS (
  SELECT week_start, artist_id, artist_name, count(*) AS total_plays,
    (rank() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist_id))::INT AS chart_rank
  FROM (SELECT *, date_trunc('week', play_date)::DATE AS week_start FROM dated_plays)
  JOIN bridge_track_artist USING (track_id) JOIN dim_artist USING (artist_id)
  GROUP BY week_start, artist_id, artist_name
)
SELECT *,
  (SELECT chart_rank FROM ranked p WHERE p.artist_id = r.artist_id AND p.week_start = r.week_start - 7)
    AS previous_rank,
  (SELECT count(*)::INT FROM ranked p
    WHERE p.artist_id = r.artist_id AND p.week_start <= r.week_start AND p.chart_rank <= 10)
    AS weeks_on_chart
FROM ranked r WHERE chart_rank <= 10

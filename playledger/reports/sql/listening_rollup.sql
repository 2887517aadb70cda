WITH labelled AS (
  SELECT listener_id, coalesce(duration_ms, 0) AS duration_ms,
    strftime(timezone('UTC', played_at), '%Y-%m') AS month_label,
    coalesce((year(release_date) // 10 * 10)::VARCHAR, 'unknown') AS decade_label,
    coalesce(explicit::VARCHAR, 'unknown') AS explicit_label
  FROM fact_play LEFT JOIN dim_track USING (track_id) LEFT JOIN dim_album USING (album_id)
)
SELECT coalesce(month_label, 'all') AS play_month, coalesce(decade_label, 'all') AS release_decade,
  coalesce(explicit_label, 'all') AS explicit_flag, count(*) AS total_plays,
  count(DISTINCT listener_id) AS listeners, sum(duration_ms)::BIGINT AS track_ms
FROM labelled GROUP BY CUBE (month_label, decade_label, explicit_label) HAVING count(*) > 0

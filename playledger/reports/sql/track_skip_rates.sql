WITH gaps AS (
  SELECT p.track_id, epoch_us(n.played_at) - epoch_us(p.played_at) AS gap
  FROM fact_play p ASOF JOIN fact_play n ON p.listener_id = n.listener_id AND p.played_at < n.played_at
)
SELECT track_id, count(*) AS judged_plays,
  count(*) FILTER (gap < duration_ms::BIGINT * 500) AS skipped_plays,
  skipped_plays / judged_plays AS skip_rate
FROM gaps JOIN dim_track USING (track_id) WHERE gap <= 1800000000 AND duration_ms > 0
GROUP BY track_id

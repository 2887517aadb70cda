WITH timed AS (
  SELECT listener_id, track_id, year(timezone('UTC', played_at))::INT AS play_year,
    least(
      greatest(duration_ms, 0), (min(epoch_us(played_at)) OVER later - epoch_us(played_at)) // 1000
    ) AS ms
  FROM fact_play LEFT JOIN dim_track USING (track_id)
  WINDOW later AS (
    PARTITION BY listener_id ORDER BY epoch_us(played_at)
    RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
  )
),
standings AS (
  SELECT listener_id, play_year, artist_id AS top_artist_id, sum(ms)::BIGINT AS top_artist_ms,
    count(*) OVER (PARTITION BY artist_id, play_year) AS artist_listeners,
    rank() OVER (PARTITION BY artist_id, play_year ORDER BY sum(ms) DESC) AS fan_rank
  FROM timed JOIN bridge_track_artist USING (track_id) GROUP BY listener_id, play_year, artist_id
),
tops AS (
  SELECT DISTINCT ON (listener_id, play_year) * FROM standings
  ORDER BY top_artist_ms DESC, top_artist_id
),
years AS (
  SELECT listener_id, play_year, count(*) AS total_plays, sum(ms)::BIGINT AS listened_ms
  FROM timed GROUP BY ALL
)
SELECT * FROM years LEFT JOIN tops USING (listener_id, play_year)

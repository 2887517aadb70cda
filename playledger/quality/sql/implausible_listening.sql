WITH $dated_plays,
counted AS (
  SELECT *, count(*) OVER (PARTITION BY listener_id, play_date, track_id) AS repeats,
    count(*) OVER (PARTITION BY listener_id, played_at) AS at_once
  FROM dated_plays
)
SELECT listener_id, play_date, 'sleepless' AS sign,
  count(DISTINCT hour(timezone('UTC', played_at))) AS measure
FROM counted GROUP BY ALL HAVING measure >= 20
UNION ALL
SELECT listener_id, play_date, 'looping', max(repeats) FROM counted WHERE repeats >= 20 GROUP BY ALL
UNION ALL
SELECT listener_id, play_date, 'simultaneous', max(at_once) FROM counted WHERE at_once >= 2 GROUP BY ALL

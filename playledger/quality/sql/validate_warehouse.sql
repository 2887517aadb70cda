SELECT fact_play_count, dim_track_count, fact_play_count > 0 AND dim_track_count > 0 AS passed,
  CASE WHEN fact_play_count = 0 THEN 'fact_play' WHEN dim_track_count = 0 THEN 'dim_track' END
    AS empty_table
FROM (
  SELECT (SELECT count(*) FROM fact_play) AS fact_play_count,
    (SELECT count(*) FROM dim_track) AS dim_track_count
)

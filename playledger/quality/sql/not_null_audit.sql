WITH counted(table_name, column_name, figures) AS (
  UNPIVOT (SELECT 'dim_album' AS t, $column_figures FROM dim_album) ON COLUMNS(* EXCLUDE t)
  UNION ALL
  UNPIVOT (SELECT 'dim_track' AS t, $column_figures FROM dim_track) ON COLUMNS(* EXCLUDE t)
  UNION ALL
  UNPIVOT (SELECT 'dim_artist' AS t, $column_figures FROM dim_artist) ON COLUMNS(* EXCLUDE t)
  UNION ALL
  UNPIVOT (SELECT 'bridge_track_artist' AS t, $column_figures FROM bridge_track_artist)
    ON COLUMNS(* EXCLUDE t)
  UNION ALL
  UNPIVOT (SELECT 'fact_play' AS t, $column_figures FROM fact_play) ON COLUMNS(* EXCLUDE t)
)
SELECT table_name, column_name,
  NOT (column_name IN (
    'release_date', 'release_date_precision', 'artist_order', 'context_type', 'context_uri',
    'duration_ms', 'explicit', 'track_number', 'disc_number', 'is_local'
  ) OR (table_name = 'dim_track' AND column_name = 'album_id')) AS required,
  figures[1] AS row_count, figures[2] AS null_count, figures[3] AS empty_count,
  NOT required OR null_count = 0 AS passed
FROM counted

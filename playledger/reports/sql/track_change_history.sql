WITH $staged_payloads,
seen AS (
  SELECT *, row_number() OVER (PARTITION BY staged_track ORDER BY staged_at, listener_id) AS n,
    row_number() OVER (
      PARTITION BY staged_track, track_name, duration_ms, explicit, album_id
      ORDER BY staged_at, listener_id
    ) AS n_alike
  FROM decoded WHERE track_name IS NOT NULL
),
runs AS (
  SELECT staged_track, track_name, duration_ms, explicit, album_id, n - n_alike AS run,
    min(n) AS first_n, min(staged_at) AS valid_from, count(*) AS sightings
  FROM seen GROUP BY ALL
)
SELECT staged_track AS track_id, (row_number() OVER versions)::INT AS version_no, track_name,
  duration_ms, explicit, album_id, valid_from, lead(valid_from) OVER versions AS valid_to, sightings
FROM runs WINDOW versions AS (PARTITION BY staged_track ORDER BY first_n)

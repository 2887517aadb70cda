WITH $staged_payloads,
current_payloads AS (
  SELECT listener_id, staged_at AS played_at, staged_track AS track_id FROM payloads
  WHERE sighting IN (
    SELECT max(sighting) FROM usable GROUP BY track_id
    UNION SELECT max(sighting) FROM usable WHERE has_album GROUP BY album_id
    UNION SELECT max(sighting) FROM mentions GROUP BY track_id, artist_id
  )
),
arrived AS (
  SELECT * EXCLUDE (payload_json), timezone('UTC', ingested_at)::DATE AS arrival FROM staged
),
expired AS (
  FROM arrived
  SEMI JOIN fact_play USING (listener_id, played_at, track_id)
  ANTI JOIN current_payloads USING (listener_id, played_at, track_id)
  WHERE arrival <= (SELECT max(arrival) - 7 FROM arrived)
)
SELECT * EXCLUDE (arrival) FROM arrived ANTI JOIN expired USING (listener_id, played_at, track_id)

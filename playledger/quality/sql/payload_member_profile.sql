WITH $staged_payloads,
kept AS (
  SELECT timezone('UTC', ingested_at)::DATE AS ingest_date, item -> '$.track' AS track,
    count(*) OVER (PARTITION BY timezone('UTC', ingested_at)::DATE) AS of_day
  FROM payloads WHERE json_type(item, '$.track') = 'OBJECT'
)
SELECT ingest_date, member, count(*) AS present,
  count(*) FILTER (json_type(track, '/' || member) = 'NULL') AS null_values,
  any_value(of_day) - count(*) AS missing
FROM (SELECT *, unnest(list_distinct(json_keys(track))) AS member FROM kept)
GROUP BY ingest_date, member

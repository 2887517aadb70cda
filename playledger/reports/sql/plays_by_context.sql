SELECT context_type, context_uri, count(*) AS total_plays, count(DISTINCT listener_id) AS listeners,
  count(DISTINCT track_id) AS tracks,
  count(*) / sum(count(*)) OVER (PARTITION BY context_type) AS type_share,
  (rank() OVER (PARTITION BY context_type ORDER BY count(*) DESC, context_uri NULLS LAST))::INT
    AS type_rank
FROM fact_play GROUP BY context_type, context_uri

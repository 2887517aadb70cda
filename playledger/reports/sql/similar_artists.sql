WITH $fans,
sized AS (SELECT *, count(*) OVER (PARTITION BY artist_id) AS n FROM fans),
pairs AS (
  SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_fans,
    count(*) / (a.n + b.n - count(*)) AS similarity
  FROM sized a JOIN sized b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id
  GROUP BY a.artist_id, b.artist_id, a.n, b.n HAVING count(*) >= 2
)
SELECT *,
  (rank() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id))::INT AS similar_rank
FROM pairs QUALIFY similar_rank <= 5

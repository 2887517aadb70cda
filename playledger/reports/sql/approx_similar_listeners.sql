WITH $fans,
sized AS (SELECT *, count(*) OVER (PARTITION BY listener_id) AS n FROM fans QUALIFY n >= 5)
SELECT a.listener_id AS listener_a, b.listener_id AS listener_b, count(*) AS shared_artists,
  count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.artist_id = b.artist_id AND a.listener_id < b.listener_id
GROUP BY a.listener_id, b.listener_id, a.n, b.n HAVING similarity >= 0.5

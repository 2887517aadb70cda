WITH $local_plays,
week AS (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour FROM range(168))
SELECT weekday, hour, count(listener_id) AS total_plays, count(DISTINCT listener_id) AS listeners
FROM week LEFT JOIN local_plays ON isodow(local_time) = weekday AND hour(local_time) = hour
GROUP BY ALL

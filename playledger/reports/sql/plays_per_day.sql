WITH $dated_plays
SELECT play_date, count(*) AS total_plays FROM dated_plays GROUP BY ALL ORDER BY play_date DESC

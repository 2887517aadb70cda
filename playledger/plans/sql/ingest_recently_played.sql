WITH $ingested_plays
SELECT * FROM upserted_plays

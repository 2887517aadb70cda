WITH $ordered_plays
SELECT * FROM sessions

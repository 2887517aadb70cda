WITH $played_tracks
SELECT * FROM played_tracks ORDER BY total_plays DESC, last_played_at DESC

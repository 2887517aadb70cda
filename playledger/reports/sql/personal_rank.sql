WITH $played_tracks
SELECT *, rank() OVER (ORDER BY total_plays DESC, last_played_at DESC, track_id) AS personal_rank
FROM played_tracks

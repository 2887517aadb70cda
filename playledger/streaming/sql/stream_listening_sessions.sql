WITH $ordered_plays
SELECT listener_id, started_at, ended_at, total_plays FROM sessions

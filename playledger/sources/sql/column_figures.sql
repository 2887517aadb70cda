[count(*), count(*) - count(COLUMNS(*)), count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END)] AS "\0"

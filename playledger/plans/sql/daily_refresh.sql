WITH $refresh_counts
SELECT * FROM refresh_counts

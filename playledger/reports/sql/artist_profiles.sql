WITH $artist_entries
SELECT * FROM artist_profiles

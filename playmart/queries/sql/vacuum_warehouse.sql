-- uses: history, star, verdicts
SELECT table_name, sound AS row_count, sound AS rows_on_disk FROM star_loads
UNION ALL SELECT 'staging_events', count(*), count(*) FROM staged_events
UNION ALL SELECT 'staging_songs', count(*), count(*) FROM staged_songs

-- uses: lines, salvage, star, verdicts
SELECT table_name, sound AS row_count, rejected FROM star_loads
UNION ALL SELECT 'staging_events', count(*) - count(reason), count(reason) FROM log_records
UNION ALL SELECT 'staging_songs', count(*) - count(reason), count(reason) FROM song_records

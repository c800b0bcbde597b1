-- uses: lines, history_and_delivery, star, verdicts
SELECT table_name, sound + rejected - incomplete_rows AS row_count, incomplete_rows AS rejected FROM star_loads
UNION ALL
SELECT 'staging_events', count(*), (SELECT count(reason) FROM log_records WHERE NOT salvaged) FROM staged_events
UNION ALL
SELECT 'staging_songs', count(*), (SELECT count(reason) FROM song_records WHERE NOT salvaged) FROM staged_songs

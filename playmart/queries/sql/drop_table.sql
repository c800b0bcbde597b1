-- uses: history, star
SELECT 'artists' AS table_name, true AS table_exists, count(*) AS row_count FROM artist_rows
UNION ALL SELECT 'songs', false, 0

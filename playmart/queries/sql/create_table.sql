SELECT 'staging_songs' AS table_name, (row_number() OVER ())::INT AS column_no, column_name,
       replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       (SELECT count(*) FROM song_catalog) AS row_count
FROM (DESCRIBE song_catalog)

WITH kinds AS (
    SELECT 'activity_log' AS table_name, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE activity_log)
    UNION ALL
    SELECT 'song_catalog', column_name, column_type = 'VARCHAR' FROM (DESCRIBE song_catalog)
),
cells AS (
    SELECT 'activity_log' AS table_name, column_name, value, 1 AS one
    FROM (SELECT COLUMNS(*)::VARCHAR FROM activity_log) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_catalog', column_name, value, 1
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(one) AS row_count, count(one) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values, if(is_text, count(*) FILTER (value = ''), NULL) AS empty_rows,
       (max(length(value)) FILTER (is_text))::INT AS max_length,
       min(if(is_text, NULL, value)::DECIMAL(38, 5)) AS min_value,
       max(if(is_text, NULL, value)::DECIMAL(38, 5)) AS max_value
FROM kinds LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text

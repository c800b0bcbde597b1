-- uses: history, star
WITH names AS (SELECT ['start_time', 'user_id', 'song_id', 'artist_id', 'session_id'] AS names),
cells AS (
    SELECT unnest((FROM names)) AS column_name,
           unnest([start_time::VARCHAR, user_id::VARCHAR, song_id, artist_id, session_id::VARCHAR]) AS value
    FROM facts
),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, count(value) AS distinct_values, coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS largest_group, largest_group / sum(n)::DOUBLE AS largest_share
FROM (SELECT unnest(names) AS column_name FROM names) LEFT JOIN counts USING (column_name)
GROUP BY column_name

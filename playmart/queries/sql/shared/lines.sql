load_columns (dataset, column_no, column_name, data_type, max_length) AS (
    VALUES ('log', 1, 'artist', 'text', NULL), ('log', 2, 'auth', 'text', NULL), ('log', 3, 'firstname', 'text', NULL),
           ('log', 4, 'gender', 'text', 1), ('log', 5, 'iteminsession', 'int', NULL),
           ('log', 6, 'lastname', 'text', NULL), ('log', 7, 'length', 'seconds', NULL), ('log', 8, 'level', 'text', 4),
           ('log', 9, 'location', 'text', NULL), ('log', 10, 'method', 'text', 7), ('log', 11, 'page', 'text', NULL),
           ('log', 12, 'registration', 'millis', NULL), ('log', 13, 'sessionid', 'bigint', NULL),
           ('log', 14, 'song', 'text', NULL), ('log', 15, 'status', 'int', NULL), ('log', 16, 'ts', 'bigint', NULL),
           ('log', 17, 'useragent', 'text', NULL), ('log', 18, 'userid', 'bigint', NULL),
           ('song', 1, 'num_songs', 'int', NULL), ('song', 2, 'artist_id', 'text', NULL),
           ('song', 3, 'artist_latitude', 'degrees', NULL), ('song', 4, 'artist_longitude', 'degrees', NULL),
           ('song', 5, 'artist_location', 'text', 500), ('song', 6, 'artist_name', 'text', 500),
           ('song', 7, 'song_id', 'text', NULL), ('song', 8, 'title', 'text', 500),
           ('song', 9, 'duration', 'seconds', NULL), ('song', 10, 'year', 'int', NULL)
),
all_lines AS (
    SELECT 'log' AS dataset, false AS salvaged, * FROM log_lines
    UNION ALL SELECT 'song', false, * FROM song_lines
    UNION ALL SELECT if(starts_with(file_path, 'song_data/'), 'song', 'log'), true, * FROM salvaged_lines
),
objects AS (
    SELECT *, if(json_valid(line_text) AND regexp_matches(line_text, '^\s*\{'), line_text, NULL) AS object
    FROM all_lines WHERE trim(line_text, ' ') <> ''
),
cells AS (
    SELECT *, json_extract_string(object, if(dataset = 'song', '$.' || column_name,
                                             regexp_replace(json_path, '\[''([^'']*)''\]', '."\1"', 'g'))) AS text,
           trim(text, ' ') AS bare,
           if(regexp_full_match(bare, '[+-]?[0-9]+'), bare, NULL) AS whole,
           if(regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), bare, NULL) AS number,
           CASE data_type
               WHEN 'text' THEN text
               WHEN 'int' THEN try_cast(whole AS INT)::VARCHAR
               WHEN 'bigint' THEN try_cast(whole AS BIGINT)::VARCHAR
               WHEN 'seconds' THEN try_cast(number AS DECIMAL(18, 5))::VARCHAR
               WHEN 'millis' THEN try_cast(number AS DECIMAL(18, 0))::VARCHAR
               WHEN 'degrees' THEN try_cast(number AS DECIMAL(9, 5))::VARCHAR
           END AS value,
           CASE
               WHEN object IS NULL THEN 'malformed'
               WHEN value IS NULL AND bare <> '' THEN 'bad_number'
               WHEN length(text) > max_length THEN 'too_long'
           END AS fault
    FROM objects JOIN load_columns USING (dataset) LEFT JOIN log_paths USING (column_no)
),
records AS (
    SELECT dataset, salvaged, file_path, line_no, list(value ORDER BY column_no) AS v,
           arg_min(fault, column_no) AS reason,
           arg_min(column_name, column_no) FILTER (fault <> 'malformed') AS column_name
    FROM cells GROUP BY dataset, salvaged, file_path, line_no
),
log_records AS (
    SELECT salvaged, file_path, line_no, v[1] AS artist, v[2] AS auth, v[3] AS firstname, v[4] AS gender,
           v[5]::INT AS iteminsession, v[6] AS lastname, v[7]::DECIMAL(18, 5) AS length, v[8] AS level,
           v[9] AS location, v[10] AS method, v[11] AS page, v[12]::DECIMAL(18, 0) AS registration,
           v[13]::BIGINT AS sessionid, v[14] AS song, v[15]::INT AS status, v[16]::BIGINT AS ts,
           v[17] AS useragent, v[18]::BIGINT AS userid, reason, column_name
    FROM records WHERE dataset = 'log'
),
song_records AS (
    SELECT salvaged, file_path, line_no, v[1]::INT AS num_songs, v[2] AS artist_id,
           v[3]::DECIMAL(9, 5) AS artist_latitude, v[4]::DECIMAL(9, 5) AS artist_longitude, v[5] AS artist_location,
           v[6] AS artist_name, v[7] AS song_id, v[8] AS title, v[9]::DECIMAL(18, 5) AS duration, v[10]::INT AS year,
           reason, column_name
    FROM records WHERE dataset = 'song'
),
sound_events AS (SELECT * EXCLUDE (file_path, line_no, reason, column_name) FROM log_records WHERE reason IS NULL),
sound_songs AS (SELECT * EXCLUDE (file_path, line_no, reason, column_name) FROM song_records WHERE reason IS NULL)

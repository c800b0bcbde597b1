staged_plays AS (SELECT *, epoch_ms(ts // 1000 * 1000) AS start_time FROM staged_events WHERE page = 'NextSong'),
facts (start_time, user_id, level, song_id, artist_id, session_id, location, user_agent) AS (
    SELECT start_time, userid, level, song_id, artist_id, sessionid, location, useragent
    FROM staged_plays JOIN staged_songs ON artist = artist_name AND song = title AND length = duration
    GROUP BY ALL
),
user_rows (user_id, first_name, last_name, gender, level) AS (
    SELECT userid, firstname, lastname, gender, level FROM staged_plays WHERE userid IS NOT NULL GROUP BY ALL
),
song_rows AS (
    SELECT song_id, title, artist_id, year, duration FROM staged_songs WHERE song_id IS NOT NULL GROUP BY ALL
),
artist_rows (artist_id, name, location, latitude, longitude) AS (
    SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM staged_songs WHERE artist_id IS NOT NULL GROUP BY ALL
),
time_rows (start_time, hour, day, week, month, year, weekday) AS (
    SELECT t, hour(t)::INT, day(t)::INT, week(t)::INT, month(t)::INT, year(t)::INT, dayname(t)
    FROM (SELECT DISTINCT start_time AS t FROM staged_plays)
)

log AS (
    SELECT *, epoch_ms(ts) AS moment, epoch_ms(ts)::DATE AS day, date_trunc('week', epoch_ms(ts))::DATE AS week
    FROM activity_log
),
plays AS (SELECT * FROM log WHERE page = 'NextSong'),
user_plays AS (SELECT * FROM plays WHERE userid IS NOT NULL AND ts IS NOT NULL)

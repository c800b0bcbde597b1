-- uses: log, history, star
WITH judged AS (
    SELECT day, (
        SELECT count(DISTINCT (song_id, artist_id)) FROM song_catalog
        WHERE artist_name = artist AND title = song AND duration = length
    ) AS candidates
    FROM plays
),
days AS (
    SELECT day AS play_date, count(*) AS plays, count(*) FILTER (candidates > 0) AS matched,
           count(*) FILTER (candidates > 1) AS ambiguous
    FROM judged GROUP BY day
),
fact_days AS (
    SELECT min(epoch_ms(ts)::DATE) AS day
    FROM staged_plays JOIN staged_songs ON artist = artist_name AND song = title AND length = duration
    GROUP BY start_time, userid, level, song_id, artist_id, sessionid, location, useragent
)
SELECT *, (SELECT count(*) FROM fact_days WHERE day IS NOT DISTINCT FROM play_date) AS facts,
       matched / plays AS match_rate
FROM days

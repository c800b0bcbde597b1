-- uses: log
SELECT userid AS user_id, sessionid AS session_id, min(moment) AS started, max(ts) - min(ts) AS duration_ms,
       count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       last(page ORDER BY ts, event_id) AS last_page, last(level ORDER BY ts, event_id) AS last_level
FROM log WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY userid, sessionid

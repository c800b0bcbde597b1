-- uses: log
WITH once AS (SELECT DISTINCT userid, sessionid, ts, artist, song, length FROM user_plays WHERE sessionid IS NOT NULL)
SELECT p.artist, p.song, count(*) AS judged, count(*) FILTER (2 * (later.ts - p.ts) < p.length * 1000) AS skipped,
       skipped / judged AS skip_rate
FROM once AS p ASOF JOIN once AS later ON p.userid = later.userid AND p.sessionid = later.sessionid AND p.ts < later.ts
WHERE p.artist IS NOT NULL AND p.song IS NOT NULL AND p.length IS NOT NULL
GROUP BY p.artist, p.song

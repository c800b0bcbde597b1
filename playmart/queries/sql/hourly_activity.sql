-- uses: log
SELECT date_trunc('hour', moment) AS hour_start, level, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (status >= 400) AS failures, count(DISTINCT userid) FILTER (page = 'NextSong') AS listeners
FROM (SELECT DISTINCT userid, sessionid, iteminsession, moment, page, level, status FROM log WHERE ts IS NOT NULL)
GROUP BY ALL

-- uses: log
WITH pauses AS (
    SELECT userid, ts, moment, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause FROM user_plays
),
spells AS (SELECT *, count(*) FILTER (pause >= 1800000) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM pauses)
SELECT userid AS user_id, min(moment) AS started, max(moment) AS ended, count(*) AS plays
FROM spells GROUP BY userid, spell

-- uses: log
WITH once AS (SELECT DISTINCT userid, sessionid, ts, length FROM plays WHERE ts IS NOT NULL AND length > 0),
counts AS (
    SELECT epoch_ms(instant) AS moment, count(*) AS playing
    FROM (SELECT DISTINCT ts AS instant FROM once)
    JOIN once ON ts <= instant AND ts * 100 + (length::DECIMAL(28, 5) * 100000)::BIGINT > instant * 100
    GROUP BY instant
)
SELECT moment::DATE AS play_date, max(playing) AS peak, first(moment ORDER BY playing DESC, moment) AS peak_time
FROM counts GROUP BY play_date

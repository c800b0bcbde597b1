-- uses: log
WITH marked AS (
    SELECT *, min(ts) FILTER (level = 'free') OVER own AS free_start,
           min(ts) FILTER (level = 'paid') OVER own AS paid_start
    FROM log WHERE userid IS NOT NULL AND ts IS NOT NULL WINDOW own AS (PARTITION BY userid)
),
judged AS (
    SELECT *, level = 'free' AND page = 'NextSong' AND (ts >= paid_start) IS NOT TRUE AS counts
    FROM marked WHERE free_start IS NOT NULL AND (paid_start <= free_start) IS NOT TRUE
)
SELECT userid AS user_id, paid_start IS NOT NULL AS upgraded, paid_start - free_start AS wait_ms,
       count(DISTINCT ts) FILTER (counts) AS free_plays, count(DISTINCT day) FILTER (counts) AS free_days
FROM judged GROUP BY ALL

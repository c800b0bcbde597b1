-- uses: batches
SELECT epoch_ms(ts)::DATE AS play_date, count(DISTINCT (userid, sessionid, ts, artist, song)) AS plays,
       count(DISTINCT userid) AS listeners, bool_or(new_event) AS refreshed
FROM all_plays WHERE ts IS NOT NULL GROUP BY play_date

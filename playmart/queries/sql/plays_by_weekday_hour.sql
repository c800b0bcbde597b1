-- uses: history, star
SELECT weekday, hour, count(start_time) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM (SELECT dayname(DATE '2024-01-01' + (n // 24)::INT) AS weekday, (n % 24)::INT AS hour FROM range(168) AS slots (n))
LEFT JOIN facts ON dayname(start_time) = weekday AND hour(start_time) = hour
GROUP BY ALL

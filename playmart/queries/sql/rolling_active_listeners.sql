-- uses: log
SELECT play_date, count(DISTINCT userid) FILTER (day = play_date) AS listeners_1d,
       count(DISTINCT userid) FILTER (day > play_date - 7) AS listeners_7d, count(DISTINCT userid) AS listeners_28d
FROM (SELECT DISTINCT day AS play_date FROM user_plays)
JOIN (SELECT DISTINCT userid, day FROM user_plays) ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date

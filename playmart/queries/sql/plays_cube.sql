-- uses: log
SELECT grouping(month_start, level, gender, location)::INT AS rolled_up, month_start, level, gender, location,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM (SELECT *, date_trunc('month', moment)::DATE AS month_start FROM plays)
GROUP BY CUBE (month_start, level, gender, location) HAVING count(*) > 0

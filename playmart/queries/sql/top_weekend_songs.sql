-- uses: history, star, weekend
SELECT * FROM weekend_chart

-- uses: lines, delivery, star, verdicts, etl, weekend
SELECT * FROM weekend_chart WHERE NOT EXISTS (FROM etl_steps WHERE status = 'failed')

-- uses: history, star, verdicts
SELECT table_name,
       CASE WHEN step = failed_step THEN 'failed' WHEN step > failed_step THEN 'skipped' ELSE 'loaded' END AS status,
       if(status = 'loaded', sound, 0) AS row_count, if(status = 'skipped', NULL, rejected) AS violating_rows
FROM (SELECT *, min(step) FILTER (rejected > 0) OVER () AS failed_step FROM star_loads)

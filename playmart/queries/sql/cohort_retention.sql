-- uses: log
WITH cohorts AS (
    SELECT userid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM user_plays GROUP BY userid
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size, count(DISTINCT userid) AS listeners,
       listeners / cohort_size AS retention
FROM user_plays JOIN cohorts USING (userid) GROUP BY cohort_week, weeks_later, cohort_size

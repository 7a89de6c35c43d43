WITH weeks AS (
    SELECT userid, date_trunc('week', day)::DATE AS week,
           min(week) OVER (PARTITION BY userid) AS cohort_week
    FROM {{listening_days}}
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT userid) AS listeners, cohort_size, listeners / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT userid) AS cohort_size FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size

WITH active AS (
    SELECT author, month, min(month) OVER (PARTITION BY author) AS cohort_month
    FROM {{comments_with_month}}
    WHERE month IS NOT NULL AND author NOT IN ('', '[deleted]')
), cohorts AS (
    SELECT cohort_month, count(DISTINCT author) AS n_cohort FROM active GROUP BY ALL
)
SELECT cohort_month,
    date_diff('month', (cohort_month || '-01')::DATE, (month || '-01')::DATE)::INTEGER AS months_later,
    count(DISTINCT author) AS n_active, n_cohort, n_active / n_cohort AS retention
FROM active JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, n_cohort

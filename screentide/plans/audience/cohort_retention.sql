WITH visits AS (
    SELECT DISTINCT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM ${prepared_activity} WHERE week IS NOT NULL AND user_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
           unnest(generate_series(0, ((SELECT max(week) FROM visits) - cohort_week) // 7))::INT
               AS weeks_since
    FROM visits GROUP BY cohort_week
)
SELECT c.cohort_week, weeks_since, cohort_users, count(user_id) AS active_users,
       active_users / cohort_users AS retention
FROM cohorts c
LEFT JOIN visits v ON v.cohort_week = c.cohort_week AND v.week = c.cohort_week + 7 * weeks_since
GROUP BY 1, 2, 3

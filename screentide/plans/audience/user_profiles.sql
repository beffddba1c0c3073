WITH known AS (
    SELECT *, sum(time_spent) OVER (PARTITION BY user_id, application) AS spent
    FROM ${prepared_activity} WHERE user_id IS NOT NULL
),
totals AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT day)::INT AS active_days, count(DISTINCT application) AS applications,
           sum(time_spent)::BIGINT AS total_time,
           any_value(application ORDER BY spent DESC, application) FILTER (spent IS NOT NULL)
               AS top_application
    FROM known GROUP BY user_id
)
SELECT user_id, age, gender, totals.* EXCLUDE (user_id),
       if(total_time IS NULL, NULL, rank() OVER (ORDER BY total_time DESC NULLS LAST)) AS time_rank
FROM totals JOIN ${usual_demographics} USING (user_id)

WITH observations AS (
    SELECT category, gender, user_id,
           avg(time_spent) FILTER (gender = 'F') AS woman,
           avg(time_spent) FILTER (gender = 'M') AS man
    FROM ${categorized_activity}
    WHERE user_id IS NOT NULL AND time_spent IS NOT NULL AND gender IN ('M', 'F')
    GROUP BY ALL
)
SELECT category, count(woman) AS women, count(man) AS men,
       avg(woman) AS mean_women, avg(man) AS mean_men,
       CASE WHEN count(DISTINCT woman) > 1 OR count(DISTINCT man) > 1
            THEN (mean_women - mean_men) / sqrt(var_samp(woman) / women + var_samp(man) / men)
       END AS t_value
FROM observations
GROUP BY category

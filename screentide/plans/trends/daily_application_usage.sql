-- Total and mean time per application and day.
SELECT application, day, sum(time_spent)::BIGINT AS total_time, avg(time_spent) AS mean_time
FROM ${prepared_activity}
WHERE day IS NOT NULL AND application IS NOT NULL AND time_spent IS NOT NULL
GROUP BY ALL

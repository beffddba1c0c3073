WITH daily AS ${daily_application_usage},
points AS (
    SELECT application, c.day AS shift_day, p.day >= c.day AS is_after, p.mean_time,
           avg(p.mean_time) OVER (PARTITION BY application, c.day, p.day >= c.day) AS level
    FROM daily c JOIN daily p USING (application)
),
cuts AS (
    SELECT application, count(*)::INT AS days, shift_day,
           max(level) FILTER (NOT is_after) AS mean_before,
           max(level) FILTER (is_after) AS mean_after,
           sum((mean_time - level) ^ 2) AS cost
    FROM points
    GROUP BY application, shift_day
    HAVING count_if(is_after) >= 7 AND count_if(NOT is_after) >= 7
    QUALIFY cost <= min(cost) OVER (PARTITION BY application) * (1 + 1e-9)
)
SELECT * EXCLUDE (cost) FROM cuts QUALIFY shift_day = min(shift_day) OVER (PARTITION BY application)

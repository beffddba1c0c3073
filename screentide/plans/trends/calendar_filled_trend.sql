WITH daily AS ${daily_application_usage},
calendar AS (
    SELECT application, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY application
),
filled AS (
    SELECT c.application, c.day, c.day = d.day AS observed,
           if(c.day = d.day, total_time, 0) AS total_time, mean_time
    FROM calendar c ASOF JOIN daily d ON c.application = d.application AND c.day >= d.day
)
SELECT *, lag(total_time, 7) OVER (PARTITION BY application ORDER BY day) AS week_ago,
       avg(total_time) OVER (PARTITION BY application ORDER BY day ROWS 6 PRECEDING) AS avg_7d
FROM filled

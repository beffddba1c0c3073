WITH RECURSIVE daily AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY application ORDER BY day) AS step
    FROM ${daily_application_usage}
),
smoothed AS (
    SELECT application, day, mean_time AS value, NULL::DOUBLE AS forecast, mean_time AS level,
           0::DOUBLE AS slope, step
    FROM daily WHERE step = 1
    UNION ALL
    SELECT d.application, d.day, mean_time, level + slope, 0.3 * mean_time + 0.7 * (level + slope),
           0.1 * (0.3 * mean_time + 0.7 * (level + slope) - level) + 0.9 * slope, d.step
    FROM smoothed s JOIN daily d ON d.application = s.application AND d.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed

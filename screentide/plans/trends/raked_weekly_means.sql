WITH RECURSIVE cells AS MATERIALIZED (
    SELECT week, band, gender, count(*) AS n, sum(time_spent) AS spent,
           sum(n) OVER (PARTITION BY week) AS week_rows,
           sum(n) OVER (PARTITION BY band) / sum(n) OVER () AS band_share,
           sum(n) OVER (PARTITION BY gender) / sum(n) OVER () AS gender_share
    FROM ${prepared_activity}
    WHERE week IS NOT NULL AND time_spent IS NOT NULL AND age IS NOT NULL AND gender IN ('M', 'F')
    GROUP BY week, band, gender
),
raked AS (
    SELECT *, 1::DOUBLE AS weight, 0 AS step FROM cells
    UNION ALL
    SELECT * EXCLUDE (weight, step),
           weight * week_rows * if(step % 2 = 0,
               band_share / sum(weight * n) OVER (PARTITION BY week, band),
               gender_share / sum(weight * n) OVER (PARTITION BY week, gender)),
           step + 1
    FROM raked WHERE step < 40
)
SELECT week, band, gender, weight,
       sum(weight * spent) OVER (PARTITION BY week) / sum(weight * n) OVER (PARTITION BY week)
           AS adjusted_mean
FROM raked
WHERE step = 40

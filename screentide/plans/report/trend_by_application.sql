WITH points AS (
    SELECT day, application, avg(mean_time_spent) AS value FROM ${dated_cells} GROUP BY ALL
)
SELECT *,
       avg(index) OVER (ORDER BY day NULLS FIRST, application NULLS FIRST ROWS 4 PRECEDING)
           AS moving_avg,
       avg(index) OVER (PARTITION BY application ORDER BY day NULLS FIRST ROWS 4 PRECEDING)
           AS smoothed_index
FROM (SELECT *, lag(value) OVER (PARTITION BY application ORDER BY day NULLS FIRST) AS index
      FROM points)

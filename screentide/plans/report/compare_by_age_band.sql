SELECT day AS timestamp, CASE WHEN band IS NOT NULL THEN 'age' END AS criterion, band AS variable,
       avg(mean_time_spent) AS value
FROM ${listed_cells}
GROUP BY day, band

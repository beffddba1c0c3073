-- Every point of the report, with the columns that order it and both moving averages.
WITH cells AS ${listed_cells},
members AS (
    SELECT day, 1 AS dimension, 'age' AS name, age, band AS variable, avg(mean_time_spent) AS value
    FROM cells GROUP BY day, age, band
    UNION ALL
    SELECT day, 2, 'gender', NULL, gender, avg(mean_time_spent) FROM cells GROUP BY day, gender
    UNION ALL
    SELECT day, 3, 'category', NULL, category, avg(mean_time_spent)
    FROM cells GROUP BY day, category
),
labelled AS (
    SELECT *, CASE WHEN variable IS NOT NULL THEN name END AS criterion,
           row_number() OVER (
               ORDER BY day NULLS FIRST, dimension, age NULLS FIRST, variable NULLS FIRST) AS place
    FROM members
),
indexed AS (
    SELECT *, lag(value) OVER (PARTITION BY criterion, variable ORDER BY place) AS index
    FROM labelled
)
SELECT day AS timestamp, criterion, variable, value, index,
       avg(index) OVER (ORDER BY place ROWS 4 PRECEDING) AS moving_avg,
       avg(index) OVER (PARTITION BY criterion, variable ORDER BY place ROWS 4 PRECEDING)
           AS smoothed_index,
       dimension, place
FROM indexed

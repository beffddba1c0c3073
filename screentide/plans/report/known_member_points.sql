-- Daily values of the known age bands, genders and categories.
SELECT day, criterion, variable, avg(mean_time_spent) AS value
FROM (SELECT *, unnest(['age', 'gender', 'category']) AS criterion,
             unnest([band, gender, category]) AS variable
      FROM ${listed_cells})
WHERE day IS NOT NULL AND variable IS NOT NULL
GROUP BY ALL

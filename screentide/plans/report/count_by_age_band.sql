SELECT band AS variable, count(*) AS count
FROM (SELECT DISTINCT day, age, band FROM ${prepared_activity} WHERE age IS NOT NULL)
GROUP BY band

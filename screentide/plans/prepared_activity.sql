-- Cleaned activity with its age band and its calendar columns in Paris.
SELECT *,
       CASE WHEN age < 15 THEN 'moins de 15 ans'
            WHEN age <= 25 THEN '15-25 ans'
            WHEN age <= 35 THEN '26-35 ans'
            WHEN age <= 45 THEN '35-45 ans'
            WHEN age > 45 THEN 'plus de 45 ans' END AS band,
       timezone('Europe/Paris', timezone('UTC', timestamp)) AS local_time,
       local_time::DATE AS day,
       date_trunc('week', local_time)::DATE AS week
FROM ${clean_activity}

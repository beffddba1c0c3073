WITH hourly AS (
    SELECT user_id, count(DISTINCT (age, gender)) AS people
    FROM ${clean_activity}
    WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND age IS NOT NULL AND gender IN ('M', 'F')
    GROUP BY user_id, date_trunc('hour', timestamp)
)
SELECT user_id, count(*) AS hours, count(*) FILTER (people > 1) AS mixed_hours,
       max(people) AS most_people
FROM hourly
GROUP BY user_id
HAVING mixed_hours >= 5 AND 20 * mixed_hours >= hours

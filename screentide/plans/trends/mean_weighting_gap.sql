WITH timed AS (SELECT * FROM ${prepared_activity} WHERE day IS NOT NULL AND time_spent IS NOT NULL),
units AS (
    SELECT day, gender, 'row' AS unit, time_spent AS spent FROM timed
    UNION ALL
    SELECT day, gender, 'cell', avg(time_spent) FROM timed
    GROUP BY day, gender, timestamp, age, application
    UNION ALL
    SELECT day, gender, 'user', avg(time_spent) FROM timed
    WHERE user_id IS NOT NULL GROUP BY day, gender, user_id
)
SELECT day, gender,
       avg(spent) FILTER (unit = 'row') AS row_mean,
       avg(spent) FILTER (unit = 'cell') AS cell_mean,
       avg(spent) FILTER (unit = 'user') AS user_mean,
       count(*) FILTER (unit = 'row') AS row_count,
       count(*) FILTER (unit = 'cell') AS cells,
       count(*) FILTER (unit = 'user') AS users
FROM units
GROUP BY day, gender

WITH states AS (
    SELECT user_id, day, age, gender
    FROM ${prepared_activity}
    WHERE user_id IS NOT NULL AND day IS NOT NULL AND age IS NOT NULL AND gender IN ('M', 'F')
    GROUP BY user_id, day, age, gender
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY count(*) DESC, age, gender) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day)
              - row_number() OVER (PARTITION BY user_id, age, gender ORDER BY day) AS run
    FROM states
)
SELECT user_id, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY user_id ORDER BY min(day)) AS valid_to,
       age, gender, count(*)::INT AS observed_days
FROM runs
GROUP BY user_id, age, gender, run

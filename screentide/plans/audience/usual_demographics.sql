-- Each user's most frequent age, plausible age and known gender. Ties go to the lower value.
WITH counted AS (
    SELECT user_id, age, band, gender,
           count(*) OVER (PARTITION BY user_id, age) AS age_rows,
           count(*) OVER (PARTITION BY user_id, gender) AS gender_rows
    FROM ${prepared_activity} WHERE user_id IS NOT NULL
)
SELECT user_id,
       any_value(age ORDER BY age_rows DESC, age) AS age,
       any_value(band ORDER BY age_rows DESC, age) AS band,
       any_value(age ORDER BY age_rows DESC, age) FILTER (age BETWEEN 1 AND 120) AS plausible_age,
       any_value(gender ORDER BY gender_rows DESC, gender) FILTER (gender IN ('M', 'F')) AS gender
FROM counted
GROUP BY user_id

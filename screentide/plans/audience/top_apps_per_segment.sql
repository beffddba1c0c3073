SELECT band, gender,
       (row_number() OVER (
           PARTITION BY band, gender ORDER BY sum(time_spent) DESC, application))::INT
           AS position,
       application, sum(time_spent)::BIGINT AS total_time, count(DISTINCT user_id) AS users,
       total_time / sum(total_time) OVER (PARTITION BY band, gender) AS share
FROM ${prepared_activity}
WHERE application IS NOT NULL AND time_spent > 0 AND age IS NOT NULL AND gender IN ('M', 'F')
GROUP BY band, gender, application
QUALIFY position <= 10

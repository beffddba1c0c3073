SELECT band, isodow(day)::INT AS weekday, hour(local_time)::INT AS local_hour,
       count(DISTINCT user_id) AS users, sum(time_spent)::BIGINT AS total_time,
       total_time / sum(total_time) OVER (PARTITION BY band) AS share
FROM ${prepared_activity}
WHERE day IS NOT NULL AND time_spent > 0
GROUP BY 1, 2, 3

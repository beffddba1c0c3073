SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY sum(time_spent) DESC, application))::INT
           AS position,
       application, sum(time_spent)::BIGINT AS total_time, count(*) AS deliveries
FROM (SELECT *, time_bucket(INTERVAL 6 HOURS, timestamp) - to_hours(unnest([0, 6, 12, 18]))
                    AS window_start
      FROM ${dated_deliveries})
WHERE application IS NOT NULL AND time_spent > 0
GROUP BY window_start, application
QUALIFY position <= 10

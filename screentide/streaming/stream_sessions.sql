WITH marked AS (
    SELECT *, if(timestamp <= INTERVAL 90 MINUTES + lag(timestamp) OVER (
                     PARTITION BY user_id, application ORDER BY timestamp),
                 NULL, timestamp) AS opens
    FROM ${dated_deliveries}
    WHERE user_id IS NOT NULL AND application IS NOT NULL AND time_spent > 0
)
SELECT user_id, application, first_timestamp, max(timestamp) AS last_timestamp,
       count(*) AS deliveries, sum(time_spent)::BIGINT AS total_time
FROM (SELECT *, max(opens) OVER (PARTITION BY user_id, application ORDER BY timestamp)
                    AS first_timestamp
      FROM marked)
GROUP BY ALL

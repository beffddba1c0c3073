WITH used AS (
    SELECT *, date_trunc('hour', timestamp) AS hour
    FROM ${union_activity} WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND time_spent > 0
)
SELECT user_id, min(hour) AS session_start, max(hour) + INTERVAL 1 HOUR AS session_end,
       count(DISTINCT hour)::INT AS hours, count(DISTINCT application) AS applications,
       sum(time_spent)::BIGINT AS total_time
FROM (SELECT *, hour - to_hours(dense_rank() OVER (PARTITION BY user_id ORDER BY hour)) AS run
      FROM used)
GROUP BY user_id, run

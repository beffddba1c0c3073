WITH busy AS (
    SELECT date_trunc('hour', timestamp) AS hour, count(*) AS n, count(DISTINCT user_id) AS people
    FROM ${union_activity} WHERE timestamp IS NOT NULL GROUP BY 1
),
calendar AS (
    SELECT *, timezone('Europe/Paris', timezone('UTC', hour)) AS local_time,
           count(n) OVER (ORDER BY hour) AS run
    FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM busy)
    LEFT JOIN busy USING (hour)
)
SELECT hour, local_time::DATE AS day, hour(local_time)::INT AS local_hour,
       coalesce(n, 0) AS row_count, coalesce(people, 0) AS users,
       if(n IS NULL, count(*) OVER (PARTITION BY run) - 1, 0)::INT AS gap_hours
FROM calendar

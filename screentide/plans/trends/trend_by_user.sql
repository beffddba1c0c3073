WITH daily AS (
    SELECT user_id, day, sum(time_spent)::BIGINT AS total_time
    FROM ${prepared_activity} WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
indexed AS (
    SELECT *, lag(total_time) OVER by_day AS index,
           if(lag(day) OVER by_day = day - 1, NULL, day) AS streak_start
    FROM daily WINDOW by_day AS (PARTITION BY user_id ORDER BY day)
)
SELECT * EXCLUDE (streak_start),
       avg(index) OVER (PARTITION BY user_id ORDER BY day ROWS 4 PRECEDING) AS smoothed_index,
       (day - max(streak_start) OVER (PARTITION BY user_id ORDER BY day) + 1)::INT AS streak_days
FROM indexed

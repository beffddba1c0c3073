WITH level_0 AS (
    SELECT day, category, gender, band, application, age, user_id, time_spent,
           count(DISTINCT user_id) OVER (PARTITION BY day, category, gender, band, application, age) AS users
    FROM ${categorized_activity}
    WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND time_spent IS NOT NULL
), level_1 AS (
    SELECT * REPLACE (NULL::INT AS age,
           count(DISTINCT user_id) OVER (PARTITION BY day, category, gender, band, application) AS users)
    FROM level_0 WHERE level_0.users < 10
), level_2 AS (
    SELECT * REPLACE (NULL::VARCHAR AS application,
           count(DISTINCT user_id) OVER (PARTITION BY day, category, gender, band) AS users)
    FROM level_1 WHERE level_1.users < 10
), level_3 AS (
    SELECT * REPLACE (NULL::VARCHAR AS gender, NULL::VARCHAR AS band,
           count(DISTINCT user_id) OVER (PARTITION BY day, category) AS users)
    FROM level_2 WHERE level_2.users < 10
)
SELECT day, level, category, gender, band, application, age, users,
       count(*) AS row_count, avg(time_spent) AS mean_time
FROM (SELECT 0 AS level, * FROM level_0 UNION ALL SELECT 1, * FROM level_1
      UNION ALL SELECT 2, * FROM level_2 UNION ALL SELECT 3, * FROM level_3)
WHERE users >= 10
GROUP BY ALL

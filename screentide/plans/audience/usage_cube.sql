SELECT week, grouping(band, gender, category)::INT AS level, band, gender, category,
       count(*) AS row_count, count(DISTINCT user_id) AS users, avg(time_spent) AS mean_time
FROM ${categorized_activity}
WHERE week IS NOT NULL
GROUP BY week, CUBE (band, gender, category)

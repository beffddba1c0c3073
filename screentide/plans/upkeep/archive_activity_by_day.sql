SELECT day, count(*) AS row_count, count(DISTINCT user_id) AS users,
       sum(time_spent)::BIGINT AS total_time,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ${prepared_activity}
GROUP BY day

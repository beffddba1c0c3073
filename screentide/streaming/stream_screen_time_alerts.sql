SELECT user_id, day, min(timestamp) FILTER (so_far >= 7200) AS reached_at,
       sum(time_spent)::BIGINT AS total_time
FROM (SELECT *, sum(time_spent) OVER (PARTITION BY user_id, day ORDER BY timestamp) AS so_far
      FROM ${dated_deliveries}
      WHERE user_id IS NOT NULL AND time_spent > 0)
GROUP BY user_id, day
HAVING total_time >= 7200

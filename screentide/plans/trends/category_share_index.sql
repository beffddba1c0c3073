SELECT *, total_time / sum(total_time) OVER (PARTITION BY day) AS share,
       (rank() OVER (PARTITION BY day ORDER BY total_time DESC))::INT AS day_rank,
       100 * total_time / arg_min(total_time, day) OVER (PARTITION BY category) AS base_100
FROM (SELECT day, category, sum(time_spent)::BIGINT AS total_time
      FROM ${categorized_activity}
      WHERE day IS NOT NULL AND time_spent > 0
      GROUP BY ALL)

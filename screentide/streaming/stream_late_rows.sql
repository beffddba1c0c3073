SELECT day, count(*) FILTER (delay <= 86400) AS on_time, count(*) FILTER (delay > 86400) AS late,
       avg(time_spent) FILTER (delay <= 86400) AS on_time_mean, avg(time_spent) AS final_mean,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay
      FROM ${dated_deliveries})
GROUP BY day

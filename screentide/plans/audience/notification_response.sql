SELECT application, least(notifications_received, 5) AS volume, count(*) AS row_count,
       sum(notifications_received)::BIGINT AS notifications,
       sum(times_opened_after_notification)::BIGINT AS opens,
       opens / notifications AS open_rate,
       open_rate * sum(notifications) OVER (PARTITION BY application)
           / nullif(sum(opens) OVER (PARTITION BY application), 0) AS relative_rate
FROM ${union_activity}
WHERE application IS NOT NULL AND notifications_received > 0
  AND times_opened_after_notification BETWEEN 0 AND notifications_received
GROUP BY 1, 2

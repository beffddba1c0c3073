WITH keyed AS (
    SELECT * FROM ${dated_deliveries} WHERE user_id IS NOT NULL AND application IS NOT NULL
)
SELECT delivery_id, user_id, application, timestamp,
       (SELECT min(o.timestamp) FROM keyed o
        WHERE o.user_id = n.user_id AND o.application = n.application AND o.times_opened > 0
          AND o.timestamp > n.timestamp
          AND o.timestamp <= n.timestamp + INTERVAL 24 HOURS) AS opened_at
FROM keyed n
WHERE notifications_received > 0 AND times_opened = 0

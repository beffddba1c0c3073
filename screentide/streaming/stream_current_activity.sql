SELECT * EXCLUDE (day), count(*) OVER (PARTITION BY timestamp, user_id, application) AS versions
FROM ${dated_deliveries}
WHERE user_id IS NOT NULL AND application IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY timestamp, user_id, application ORDER BY received_at DESC, delivery_id DESC) = 1

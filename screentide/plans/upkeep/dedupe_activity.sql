SELECT * EXCLUDE (export), count(*) OVER (PARTITION BY timestamp, user_id, application) AS copies
FROM (SELECT *, 1 AS export FROM activity_1 UNION ALL SELECT *, 2 FROM activity_2)
WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND application IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY timestamp, user_id, application
    ORDER BY export DESC, time_spent DESC NULLS LAST, times_opened DESC NULLS LAST,
             notifications_received DESC NULLS LAST,
             times_opened_after_notification DESC NULLS LAST,
             age_gender DESC NULLS LAST) = 1

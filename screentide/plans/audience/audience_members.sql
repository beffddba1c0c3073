-- Who uses which application, with the size of that application's audience.
SELECT user_id, application, count(*) OVER (PARTITION BY application) AS users
FROM ${union_activity}
WHERE user_id IS NOT NULL AND application IS NOT NULL
GROUP BY user_id, application

WITH mains AS (
    SELECT user_id, date_trunc('hour', timestamp) AS hour, application
    FROM ${union_activity}
    WHERE application IS NOT NULL AND time_spent > 0
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY user_id, hour ORDER BY sum(time_spent) DESC, application) = 1
)
SELECT a.application AS from_application, b.application AS to_application,
       count(*) AS transitions, count(DISTINCT a.user_id) AS users,
       transitions / sum(transitions) OVER (PARTITION BY a.application) AS probability
FROM mains a JOIN mains b ON a.user_id = b.user_id AND b.hour = a.hour + INTERVAL 1 HOUR
GROUP BY 1, 2

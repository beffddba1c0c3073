WITH observations AS (
    SELECT user_id, day, week, band, sum(time_spent)::BIGINT AS spent
    FROM ${prepared_activity}
    WHERE day IS NOT NULL AND user_id IS NOT NULL AND time_spent IS NOT NULL
    GROUP BY ALL
)
SELECT week, band, len(times) AS user_days,
       times[(50 * user_days + 99) // 100] AS p50,
       times[(90 * user_days + 99) // 100] AS p90,
       times[(99 * user_days + 99) // 100] AS p99,
       times[-1] AS max_time
FROM (SELECT week, band, list(spent ORDER BY spent) AS times FROM observations GROUP BY ALL)

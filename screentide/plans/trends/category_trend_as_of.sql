WITH changes AS (
    SELECT application, changed_at, min(category) AS category
    FROM category_updates WHERE changed_at IS NOT NULL GROUP BY ALL
)
SELECT day, if(changed_at IS NULL, a.category, c.category) AS category, count(*) AS row_count,
       sum(time_spent)::BIGINT AS total_time, avg(time_spent) AS mean_time
FROM ${categorized_activity} a
ASOF LEFT JOIN changes c ON a.application = c.application AND a.timestamp >= c.changed_at
WHERE day IS NOT NULL
GROUP BY 1, 2

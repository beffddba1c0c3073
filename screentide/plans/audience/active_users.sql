WITH visits AS (
    SELECT DISTINCT category, user_id, day AS visited
    FROM ${categorized_activity} WHERE day IS NOT NULL AND user_id IS NOT NULL
),
calendar AS (
    SELECT category,
           unnest((SELECT generate_series(min(visited), max(visited), INTERVAL 1 DAY)
                   FROM visits))::DATE AS day
    FROM (SELECT DISTINCT category FROM visits)
)
SELECT c.category, day,
       count(DISTINCT user_id) FILTER (visited = day) AS dau,
       count(DISTINCT user_id) FILTER (visited > day - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM calendar c
LEFT JOIN visits v
    ON c.category IS NOT DISTINCT FROM v.category AND visited BETWEEN day - 27 AND day
GROUP BY c.category, day

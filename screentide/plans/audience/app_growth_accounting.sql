WITH visits AS (
    SELECT DISTINCT application, user_id, week,
           min(week) OVER (PARTITION BY application, user_id) AS first_week
    FROM ${prepared_activity}
    WHERE week IS NOT NULL AND user_id IS NOT NULL AND application IS NOT NULL
)
SELECT application, week,
       count(*) FILTER (a.first_week = week) AS new_users,
       count(a.first_week) FILTER (b.first_week IS NOT NULL) AS retained_users,
       count(*) FILTER (a.first_week < week AND b.first_week IS NULL) AS returning_users,
       count(*) FILTER (a.first_week IS NULL) AS lost_users
FROM visits a
FULL JOIN (SELECT * REPLACE (week + 7 AS week) FROM visits) b USING (application, user_id, week)
WHERE week <= (SELECT max(week) FROM visits)
GROUP BY 1, 2

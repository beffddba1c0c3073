WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week, application, sum(total_time)::BIGINT AS spent
    FROM ${daily_application_usage} GROUP BY ALL
),
changes AS (
    SELECT week, application, coalesce(a.spent, 0) AS total_time,
           coalesce(b.spent, 0) AS previous_time, total_time - previous_time AS change
    FROM weekly a
    FULL JOIN (SELECT * REPLACE (week + 7 AS week) FROM weekly) b USING (week, application)
    WHERE week IN (SELECT week FROM weekly) AND week - 7 IN (SELECT week FROM weekly)
)
SELECT week, if(change > 0, 'up', 'down') AS direction,
       (row_number() OVER (
           PARTITION BY week, change > 0 ORDER BY abs(change) DESC, application))::INT
           AS position,
       application, total_time, previous_time, change
FROM changes
WHERE change <> 0
QUALIFY position <= 10

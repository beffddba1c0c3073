WITH measured AS (
    SELECT day, band, gender, category,
           unnest(['time_spent', 'times_opened', 'notifications_received',
                   'times_opened_after_notification']) AS measure,
           unnest([mean_time_spent, mean_times_opened, mean_notifications_received,
                   mean_times_opened_after_notifications]) AS cell
    FROM ${listed_cells}
    WHERE day IS NOT NULL
),
points AS (
    SELECT day, criterion, variable, measure, avg(cell) AS value
    FROM (SELECT *, unnest(['age', 'gender', 'category']) AS criterion,
                 unnest([band, gender, category]) AS variable
          FROM measured)
    WHERE variable IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(index) OVER (
              PARTITION BY criterion, variable, measure ORDER BY day ROWS 4 PRECEDING)
              AS smoothed_index
FROM (SELECT *, lag(value) OVER (PARTITION BY criterion, variable, measure ORDER BY day) AS index
      FROM points)

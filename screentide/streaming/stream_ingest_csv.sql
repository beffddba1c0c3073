WITH activity_1 AS ${load_activity_csv},
activity_2 AS (SELECT * FROM activity_1 WHERE false)
SELECT * EXCLUDE (band, local_time, week) FROM ${prepared_activity}

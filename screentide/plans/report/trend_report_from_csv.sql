-- The report, with the parsed CSV files standing in for its input tables.
WITH activity_1 AS ${load_activity_csv},
activity_2 AS (SELECT * FROM activity_1 WHERE false),
app_categories AS ${load_categories_csv}
SELECT * FROM ${trend_report}

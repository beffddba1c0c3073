SELECT variable, count(*) AS count FROM ${saved_report_age_rows} GROUP BY variable

SELECT * EXCLUDE (position) FROM ${report_latest_rows} ORDER BY position

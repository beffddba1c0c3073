SELECT * FROM ${trend_report}

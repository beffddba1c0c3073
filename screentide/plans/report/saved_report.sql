SELECT * FROM ${trend_report_fr}

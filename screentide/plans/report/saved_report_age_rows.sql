SELECT * FROM ${trend_report_fr} WHERE criterion = 'age'

SELECT * FROM ${trend_report_fr}
WHERE criterion = 'sexe' AND variable = 'M'
ORDER BY timestamp NULLS FIRST

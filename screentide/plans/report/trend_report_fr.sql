SELECT * REPLACE (if(criterion = 'gender', 'sexe', criterion) AS criterion) FROM ${trend_report}

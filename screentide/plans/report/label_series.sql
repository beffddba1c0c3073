SELECT * REPLACE (replace(criterion, 'gender', 'sexe') AS criterion) FROM ${compare_by_gender}

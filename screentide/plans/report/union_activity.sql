SELECT * FROM activity_1 UNION ALL SELECT * FROM activity_2

SELECT * FROM ${compare_by_gender} ORDER BY timestamp NULLS FIRST, variable NULLS FIRST

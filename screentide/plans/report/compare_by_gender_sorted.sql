SELECT row_number() OVER (ORDER BY timestamp NULLS FIRST, variable NULLS FIRST) AS position,
       timestamp, variable AS gender, value
FROM ${compare_by_gender}
ORDER BY 1

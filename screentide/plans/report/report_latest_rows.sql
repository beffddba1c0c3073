SELECT (row_number() OVER (ORDER BY timestamp DESC NULLS LAST, place))::INT AS position,
       timestamp, criterion, variable, value, index, moving_avg
FROM ${report_points}
ORDER BY 1
LIMIT 20

SELECT timestamp, criterion, variable, value, index, moving_avg
FROM ${report_points}
ORDER BY timestamp DESC NULLS LAST, place

SELECT timestamp, criterion, variable, value, index FROM ${report_points}

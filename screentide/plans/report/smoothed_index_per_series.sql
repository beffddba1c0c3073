SELECT timestamp, criterion, variable, value, index, smoothed_index FROM ${report_points}

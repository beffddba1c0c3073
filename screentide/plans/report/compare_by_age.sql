SELECT timestamp, criterion, variable, value FROM ${report_points} WHERE dimension = 1

SELECT * EXCLUDE (day, band) FROM ${dated_cells}

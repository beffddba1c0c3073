SELECT * EXCLUDE (day, band) FROM ${listed_cells}

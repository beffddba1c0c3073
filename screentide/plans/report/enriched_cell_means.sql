SELECT * EXCLUDE (band) FROM ${listed_cells}

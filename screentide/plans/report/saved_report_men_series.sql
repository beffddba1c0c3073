SELECT * FROM ${men_series}

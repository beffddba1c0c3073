"""Column expressions that take column names, use only Spark built-ins and never raise on bad data."""

SELECT DISTINCT gender FROM ${clean_activity}

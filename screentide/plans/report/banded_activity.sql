SELECT * EXCLUDE (local_time, day, week) FROM ${prepared_activity}

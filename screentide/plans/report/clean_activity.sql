SELECT * EXCLUDE (raw_code) FROM ${normalize_gender}

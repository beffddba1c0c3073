SELECT raw_code, gender, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM ${normalize_gender}
GROUP BY ALL

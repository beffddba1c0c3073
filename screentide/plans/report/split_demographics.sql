SELECT * EXCLUDE (age_gender),
       try_cast(regexp_extract(string_split(age_gender, '-')[1],
                               '^[[:space:]]*[+]?([0-9]+)([.][0-9]*)?[[:space:]]*$', 1) AS INT)
           AS age,
       string_split(age_gender, '-')[2] AS gender
FROM ${union_activity}

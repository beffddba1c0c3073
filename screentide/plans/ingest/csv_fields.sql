-- The fields of each CSV line, without their quotes. Empty fields are null.
SELECT *, [nullif(trim(field, '"'), '')
           FOR field IN regexp_extract_all(',' || raw_line, ',("[^"]*"|[^,]*)', 1)] AS fields
FROM (SELECT *, 'activity' AS content FROM activity_csv_lines
      UNION ALL SELECT *, 'categories' FROM category_csv_lines)

SELECT fields[1] AS application, fields[2] AS category
FROM ${csv_fields}
WHERE content = 'categories' AND line_no <> 1 AND trim(raw_line, ' ') <> ''

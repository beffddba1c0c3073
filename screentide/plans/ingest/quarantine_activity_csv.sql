SELECT file_id, line_no,
       CASE WHEN count(*) < 8 THEN 'too_few_fields'
            WHEN count(*) > 8 THEN 'too_many_fields'
            WHEN count(field) FILTER (place = 1 AND moment IS NULL) > 0 THEN 'bad_timestamp'
            WHEN count(field) FILTER (place = 2 AND whole IS NULL
                                      OR place >= 5 AND small IS NULL) > 0
                THEN 'bad_number' END AS reason,
       raw_line
FROM ${typed_fields}
WHERE trim(raw_line, ' ') <> ''
GROUP BY file_id, line_no, raw_line
HAVING reason IS NOT NULL

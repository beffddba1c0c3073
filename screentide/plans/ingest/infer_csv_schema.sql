WITH headers AS (
    SELECT file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS name
    FROM ${activity_fields}
    WHERE line_no = 1 AND trim(raw_line, ' ') <> ''
)
SELECT file_id, place::INT AS position, coalesce(name, '') AS column_name,
       CASE count(field)
            WHEN 0 THEN 'string'
            WHEN count(small) THEN 'int'
            WHEN count(whole) THEN 'bigint'
            WHEN count_if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            WHEN count(moment) THEN 'timestamp'
            ELSE 'string' END AS data_type,
       count(field) AS filled
FROM headers LEFT JOIN ${typed_fields} USING (file_id, place)
GROUP BY file_id, place, name

-- One row per field of an activity line below a header, read as a whole number and as a UTC time.
SELECT *,
       if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL) AS whole,
       try_cast(whole AS INT) AS small,
       CASE WHEN regexp_full_match(
                field,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)?')
            THEN timezone('UTC', try_cast(field || if(length(field) = 19, 'Z', '') AS TIMESTAMPTZ))
       END AS moment
FROM (SELECT file_id, line_no, raw_line, unnest(fields) AS field,
             generate_subscripts(fields, 1) AS place
      FROM ${activity_fields}
      WHERE line_no <> 1)

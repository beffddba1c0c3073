WITH first_export AS (SELECT * FROM activity_1),
second_export AS (SELECT * FROM activity_2),
cleaned AS (
    (WITH activity_2 AS (SELECT * FROM first_export WHERE false)
     SELECT 'activity_1' AS source, * FROM ${clean_activity})
    UNION ALL
    (WITH activity_1 AS (SELECT * FROM second_export WHERE false)
     SELECT 'activity_2' AS source, * FROM ${clean_activity})
),
judged AS (
    SELECT source,
           [time_spent, times_opened, notifications_received, times_opened_after_notification]
               AS counters,
           timestamp IS NULL OR user_id IS NULL OR application IS NULL AS null_key,
           row_number() OVER (PARTITION BY source, timestamp, user_id, application) AS copy,
           [if(null_key, 'null_key', ''),
            if(timestamp <> date_trunc('hour', timestamp), 'off_hour', ''),
            if(age BETWEEN 1 AND 120, '', 'bad_age'),
            if(gender IN ('M', 'F'), '', 'bad_gender'),
            if(list_count(counters) < 4, 'null_counter', ''),
            if(list_min(counters) < 0, 'negative_counter', ''),
            if(counters[4] > counters[3] OR counters[4] > counters[2], 'excess_opens', ''),
            if(copy > 1 AND NOT null_key, 'repeated_key', '')] AS broken
    FROM cleaned
),
rules AS (
    SELECT source, unnest(['null_key', 'off_hour', 'bad_age', 'bad_gender', 'null_counter',
                           'negative_counter', 'excess_opens', 'repeated_key']) AS rule
    FROM (VALUES ('activity_1'), ('activity_2')) AS sources(source)
)
SELECT source, rule, count(*) FILTER (list_contains(broken, rule)) AS failed_rows,
       count(copy) AS total_rows
FROM rules LEFT JOIN judged USING (source)
GROUP BY source, rule

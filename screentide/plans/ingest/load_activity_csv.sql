SELECT max(moment) FILTER (place = 1) AS timestamp,
       max(whole) FILTER (place = 2) AS user_id,
       max(field) FILTER (place = 3) AS age_gender,
       max(field) FILTER (place = 4) AS application,
       max(small) FILTER (place = 5) AS time_spent,
       max(small) FILTER (place = 6) AS times_opened,
       max(small) FILTER (place = 7) AS notifications_received,
       max(small) FILTER (place = 8) AS times_opened_after_notification
FROM ${typed_fields}
WHERE trim(raw_line, ' ') <> ''
GROUP BY file_id, line_no

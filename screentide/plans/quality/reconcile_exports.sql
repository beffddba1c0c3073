WITH firsts AS (
    SELECT timestamp, user_id, application, list_sort(list(a)) AS first_rows
    FROM (SELECT DISTINCT * FROM activity_1) a GROUP BY ALL
),
seconds AS (
    SELECT timestamp, user_id, application, list_sort(list(a)) AS second_rows
    FROM (SELECT DISTINCT * FROM activity_2) a GROUP BY ALL
)
SELECT timezone('Europe/Paris', timezone('UTC', timestamp))::DATE AS day,
       count(*) FILTER (second_rows IS NULL) AS only_first,
       count(*) FILTER (first_rows IS NULL) AS only_second,
       count(*) FILTER (first_rows IS NOT DISTINCT FROM second_rows) AS agreeing,
       count(*) - only_first - only_second - agreeing AS differing
FROM firsts FULL JOIN seconds USING (timestamp, user_id, application)
WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND application IS NOT NULL
GROUP BY 1

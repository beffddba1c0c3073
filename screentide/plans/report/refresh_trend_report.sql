WITH days AS (
    SELECT timezone('Europe/Paris', timezone('UTC', timestamp))::DATE AS day,
           CASE WHEN max(export) = 1 THEN 'kept' WHEN min(export) = 2 THEN 'new'
                ELSE 'revised' END AS day_status
    FROM (SELECT timestamp, 1 AS export FROM activity_1
          UNION ALL SELECT timestamp, 2 FROM activity_2)
    GROUP BY 1
)
SELECT r.*, day_status FROM ${trend_report} r JOIN days ON r.timestamp IS NOT DISTINCT FROM day

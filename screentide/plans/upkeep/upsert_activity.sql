WITH stored AS ${union_activity},
winners AS (SELECT * EXCLUDE (delivery_id, received_at, versions) FROM ${stream_current_activity})
SELECT *, 'kept' AS action FROM stored ANTI JOIN winners USING (timestamp, user_id, application)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN stored USING (timestamp, user_id, application)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (timestamp, user_id, application)

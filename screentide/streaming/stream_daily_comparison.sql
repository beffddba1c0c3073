WITH activity_1 AS (SELECT * EXCLUDE (delivery_id, received_at, day) FROM ${dated_deliveries}),
activity_2 AS (SELECT * FROM activity_1 WHERE false)
SELECT * FROM ${known_member_points}

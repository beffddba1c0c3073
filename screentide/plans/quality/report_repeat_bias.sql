WITH merged AS (SELECT * EXCLUDE (copies) FROM ${dedupe_activity}),
incomplete AS (
    SELECT * FROM ${union_activity}
    WHERE timestamp IS NULL OR user_id IS NULL OR application IS NULL
),
lookup AS ${single_categories},
unrepeated AS (
    WITH activity_1 AS (SELECT * FROM merged),
    activity_2 AS (SELECT * FROM incomplete),
    app_categories AS (SELECT * FROM lookup)
    SELECT * FROM ${known_member_points}
)
SELECT d.*, u.value AS unrepeated_value, d.value - u.value AS bias
FROM ${known_member_points} d LEFT JOIN unrepeated u USING (day, criterion, variable)

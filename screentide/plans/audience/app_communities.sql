WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM ${audience_overlaps} WHERE 100 * shared_users >= 15 * either_users
),
reached AS (
    SELECT application, users, application AS relative FROM ${audience_members}
    UNION
    SELECT r.application, users, other_application
    FROM reached r JOIN links l ON r.relative = l.application
)
SELECT application, min(relative) AS community, count(*) AS community_size, users
FROM reached
GROUP BY application, users

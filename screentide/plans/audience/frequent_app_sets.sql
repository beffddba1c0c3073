WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, count(DISTINCT user_id) OVER () AS baskets FROM ${audience_members}
),
holders AS (
    SELECT user_id, [application] AS applications, users, baskets FROM members
    UNION ALL
    SELECT h.user_id, list_append(applications, application),
           count(*) OVER (PARTITION BY applications, application) AS held, h.baskets
    FROM holders h JOIN members m ON h.user_id = m.user_id AND application > applications[-1]
    QUALIFY held >= 5 AND 100 * held >= 2 * h.baskets
)
SELECT DISTINCT applications, len(applications)::INT AS set_size, users, users / baskets AS support
FROM holders
WHERE len(applications) > 1

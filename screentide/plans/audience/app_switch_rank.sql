-- 160 steps of the walk, which leave an error below 0.85 ^ 160.
WITH RECURSIVE switches AS MATERIALIZED (
    SELECT from_application, to_application,
           transitions / sum(transitions) OVER (PARTITION BY from_application) AS chance
    FROM ${app_switching} WHERE from_application <> to_application
),
walkers AS (
    SELECT DISTINCT unnest([from_application, to_application]) AS application,
           1::DOUBLE AS mass, 0 AS step
    FROM switches
    UNION ALL
    SELECT to_application, sum(0.85 * mass * chance), step + 1
    FROM walkers JOIN switches ON application = from_application
    WHERE step < 160
    GROUP BY to_application, step
)
SELECT application, sum(mass) / sum(sum(mass)) OVER () AS score FROM walkers GROUP BY application

WITH bands AS (
    SELECT week, coalesce(band, '') AS label, avg(time_spent) AS mean,
           count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
    FROM ${prepared_activity}
    WHERE week IS NOT NULL AND time_spent IS NOT NULL
    GROUP BY week, band
)
SELECT week, nullif(label, '') AS band,
       (coalesce(a.share, 0) - coalesce(b.share, 0)) * coalesce(b.mean, a.mean) AS mix_effect,
       coalesce(a.share, 0) * (coalesce(a.mean, b.mean) - coalesce(b.mean, a.mean)) AS rate_effect
FROM bands a FULL JOIN (SELECT * REPLACE (week + 7 AS week) FROM bands) b USING (week, label)
WHERE week IN (SELECT week FROM bands) AND week - 7 IN (SELECT week FROM bands)

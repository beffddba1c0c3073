WITH used AS (SELECT application, count(*) AS uses FROM ${union_activity} GROUP BY ALL),
listings AS (
    SELECT application, count(*) AS entries, count(DISTINCT category) AS kinds
    FROM app_categories GROUP BY ALL
),
known AS (SELECT * FROM used FULL JOIN listings USING (application) WHERE application IS NOT NULL)
SELECT application,
       CASE WHEN entries IS NULL THEN 'unlisted' WHEN uses IS NULL THEN 'unused'
            WHEN kinds = 0 THEN 'no_category' WHEN kinds > 1 THEN 'ambiguous'
            WHEN entries > 1 THEN 'repeated' ELSE 'ok' END AS status,
       coalesce(uses, 0) AS activity_rows, coalesce(entries, 0) AS lookup_rows,
       (SELECT min(c.application) FROM app_categories c
        WHERE k.entries IS NULL
          AND lower(trim(nfc_normalize(c.application), ' '))
              = lower(trim(nfc_normalize(k.application), ' '))) AS near_match
FROM known k

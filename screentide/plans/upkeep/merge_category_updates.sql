WITH winners AS (
    SELECT * FROM category_updates
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY application ORDER BY changed_at DESC, category NULLS LAST) = 1
)
SELECT a.category AS old_category, if(changed_at IS NULL, a.category, w.category) AS new_category,
       count(DISTINCT application) AS applications, count(*) AS row_count,
       sum(time_spent)::BIGINT AS total_time
FROM ${categorized_activity} a LEFT JOIN winners w USING (application)
WHERE application IS NOT NULL
GROUP BY 1, 2

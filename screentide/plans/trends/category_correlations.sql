WITH series AS (
    SELECT day, category, sum(time_spent)::DOUBLE AS spent
    FROM ${categorized_activity} WHERE time_spent IS NOT NULL GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b, count(*)::INT AS days,
       if(count(DISTINCT a.spent) > 1 AND count(DISTINCT b.spent) > 1, corr(a.spent, b.spent), NULL)
           AS correlation
FROM series a JOIN series b ON a.day = b.day AND a.category < b.category
GROUP BY 1, 2
HAVING count(*) >= 14

WITH times AS (
    SELECT application, sum(time_spent) AS spent,
           row_number() OVER (PARTITION BY application ORDER BY spent DESC) AS place,
           count(*) OVER (PARTITION BY application) AS users
    FROM ${union_activity}
    WHERE user_id IS NOT NULL AND application IS NOT NULL AND time_spent > 0
    GROUP BY application, user_id
)
SELECT application, users, sum(spent)::BIGINT AS total_time,
       sum(spent) FILTER (place <= ceil(users / 10)) / total_time AS top_decile_share,
       sum(spent * (users + 1 - 2 * place)) / users / total_time AS gini
FROM times
GROUP BY application, users

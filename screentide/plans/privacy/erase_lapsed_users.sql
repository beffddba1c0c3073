SELECT * FROM ${union_activity}
QUALIFY user_id IS NULL
     OR max(timezone('Europe/Paris', timezone('UTC', timestamp))::DATE) OVER (PARTITION BY user_id)
        >= DATE '2023-10-09'

SELECT * REPLACE (timezone('Europe/Paris', timezone('UTC', timestamp))::DATE AS timestamp)
FROM ${union_activity}

SELECT * REPLACE (CASE WHEN gender IN ('m', 'H') THEN 'M' WHEN gender = 'f' THEN 'F'
                       ELSE gender END AS gender),
       gender AS raw_code
FROM ${split_demographics}

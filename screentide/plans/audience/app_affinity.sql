SELECT application,
       (row_number() OVER (
           PARTITION BY application
           ORDER BY shared_users / either_users DESC, other_application))::INT
           AS position,
       other_application, shared_users, shared_users / either_users AS jaccard, lift
FROM ${audience_overlaps}
QUALIFY position <= 10

SELECT *, value - index AS delta, value / nullif(index, 0) AS ratio FROM ${lag_index}

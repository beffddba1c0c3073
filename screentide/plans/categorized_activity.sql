-- Prepared activity with one category for each row.
SELECT * FROM ${prepared_activity} LEFT JOIN ${single_categories} USING (application)

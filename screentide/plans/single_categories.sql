-- The smallest category of each listed application.
SELECT application, min(category) AS category FROM app_categories GROUP BY application

-- Cells, once for each lookup row of their application.
SELECT application, c.* EXCLUDE (application, day, band), category, day, band
FROM ${dated_cells} c LEFT JOIN app_categories USING (application)

-- The fields of each activity line.
SELECT * FROM ${csv_fields} WHERE content = 'activity'

"""Data quality audits that show where the inputs violate the report's assumptions."""

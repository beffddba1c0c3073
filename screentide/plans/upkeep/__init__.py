"""Maintenance jobs for the activity, category lookup and user tables."""

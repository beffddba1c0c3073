"""Batch jobs, grouped by subject area.

Each module contains parameterized DataFrame transformations and the named jobs that apply them to
the tables in a data directory. A parameter named `activity` expects the output of
`operators.cleaning.prepare_activity`, and one named `raw` expects the unprocessed activity export.
"""

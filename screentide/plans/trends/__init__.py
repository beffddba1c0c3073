"""Time series jobs.

Activity is aggregated by day or week first, so a window partitioned by series contains at most one
row per calendar day, regardless of input volume.
"""

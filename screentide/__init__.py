"""Spark jobs that turn hourly application activity into usage trends."""

__version__ = "0.1.0"

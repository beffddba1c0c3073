"""Jobs that build, refresh and query the daily trend report."""

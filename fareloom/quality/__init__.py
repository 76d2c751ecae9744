"""Data quality checks, freshness monitoring, profiling and reconciliation."""

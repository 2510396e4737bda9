"""Read-only data quality reports on files, quality gates, keys, revisions, gaps and values."""

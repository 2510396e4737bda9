"""Jobs that load raw files into bronze, silver and gold, plus backfills and maintenance."""

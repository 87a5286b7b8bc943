"""Data quality checks for the stores and marts: declared tests, freshness, reconciliation, coverage and revisions."""

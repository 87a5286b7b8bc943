"""DataFrame operators shared by the jobs: version selection, diffs, time series and graph algorithms."""

FROM {daily_run}

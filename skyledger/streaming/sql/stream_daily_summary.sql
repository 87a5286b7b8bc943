FROM {daily_summary}

"""Data sources and sinks: input tables, payload parsing, the weather API and the warehouse."""

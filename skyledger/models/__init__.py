"""Feature tables and statistical models built from the marts."""

"""Reports on top of staging and the marts: baselines, climate, risk, rainfall and geography."""

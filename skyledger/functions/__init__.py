"""Column expressions: units, UTC time, missing values, text, JSON and geography."""

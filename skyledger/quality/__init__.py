"""Data quality checks for the feed: completeness, plausibility and provider drift."""

"""Analytical queries over the stored forecasts."""

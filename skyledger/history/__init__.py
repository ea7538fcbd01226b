"""Forecast revisions and accuracy, computed from the raw archive because the merged table keeps no history."""

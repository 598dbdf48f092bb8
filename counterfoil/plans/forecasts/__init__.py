"""Scores and forecasts."""

"""Baseline and demand model forecasts for 28-day windows, and their accuracy metrics."""

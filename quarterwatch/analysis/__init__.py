"""Analytical queries over the cleaned observations and their anomaly scores."""

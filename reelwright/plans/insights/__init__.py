"""Analytical queries over the cleaned tables."""

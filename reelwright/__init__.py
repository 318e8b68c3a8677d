"""Reelwright: clean, reconcile and load film data with PySpark."""

__version__ = "0.1.0"

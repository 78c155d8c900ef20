"""Halfstar: load, profile, split and model movie ratings with PySpark."""

__version__ = "0.1.0"

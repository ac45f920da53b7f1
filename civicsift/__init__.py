"""Checking and consolidation of hand-edited location lists on Spark."""

__version__ = "0.2.6"

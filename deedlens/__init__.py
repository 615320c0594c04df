"""Deedlens: property-market analytics on Spark, from registry extracts to dashboard metrics."""

__version__ = "0.1.0"

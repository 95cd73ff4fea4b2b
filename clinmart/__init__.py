"""Profiling, cleaning, warehousing and risk models for cardiac assessments, on Apache Spark."""

__version__ = "0.1.0"

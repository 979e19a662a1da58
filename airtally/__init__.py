"""Monitoring and analytics for mobile top-up notifications on Apache Spark."""

__version__ = "0.1.0"

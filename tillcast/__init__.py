"""Retail sales series, models and forecasts on Apache Spark."""

__version__ = "0.1.0"

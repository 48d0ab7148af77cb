"""Collect, store, merge and analyse gridded temperature forecasts with Apache Spark."""

__version__ = "0.1.0"

"""Aggregate gridded climate, weather and satellite data into monthly time series per region with Spark."""

__version__ = "0.1.0"

"""Spark jobs for a city's open data on trees, green spaces, cooling spaces and air quality."""

__version__ = "0.1.0"

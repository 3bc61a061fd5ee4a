"""Spark jobs for text collections, daily song charts and a live feed of plays."""

__version__ = "0.1.0"

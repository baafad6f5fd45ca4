"""Spark jobs that track firmware releases and determine which subscribers to notify."""

__version__ = "0.3.0"

"""Tillhouse: batch and streaming analytics for retail sales on Apache Spark."""

__version__ = "0.1.0"

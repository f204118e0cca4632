"""Batch and streaming card-fraud monitoring on Apache Spark."""

__version__ = "0.1.0"

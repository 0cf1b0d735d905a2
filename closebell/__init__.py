"""Ingest, validate and audit end-of-day price bars on Apache Spark."""

__version__ = "0.1.0"

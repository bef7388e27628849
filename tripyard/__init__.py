"""Taxi trip data engineering on PySpark: ingestion, warehouse models, streaming and a tip model."""

__version__ = "0.1.0"

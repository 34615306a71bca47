"""Fuel price ingestion and analytics on Apache Spark.

``functions``  column expressions
``operators``  DataFrame transformations
``models``     forecasts, fitted price levels and segments
``sources``    readers and writers for raw files and Parquet tables
``jobs``       batch loads that write to a price store
``streaming``  Structured Streaming jobs that update tables incrementally
``plans``      named queries, each a function of a session and a data directory
"""

__version__ = "0.2.0"

"""Incremental ETL and analytics for the expense bills of small stores, on Apache Spark."""

__version__ = "0.1.0"

"""Batch jobs that load bills into the warehouse and maintain its tables."""

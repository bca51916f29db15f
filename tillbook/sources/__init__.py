"""Data sources and sinks: folders, databases and catalog tables."""

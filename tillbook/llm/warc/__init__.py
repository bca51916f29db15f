"""Convert legacy ARC web archives to WARC and read WARC files as tables."""

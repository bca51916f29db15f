"""Exact metric-space similarity join of documents, using Jaccard distance on word shingles."""

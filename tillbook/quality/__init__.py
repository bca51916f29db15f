"""Data quality checks, profiling and audits for source bills and warehouse tables."""

"""Entity resolution jobs that match records for the same supplier, receipt or product."""

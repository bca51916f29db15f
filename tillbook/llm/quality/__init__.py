"""Quality filtering using count-based heuristics and line-level boilerplate classification."""

"""PII detection and redaction using candidate generators and gradient-boosted trees."""

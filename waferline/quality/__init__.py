"""Data quality audits for feed data that is missing, malformed or silently dropped from facts."""

"""PII detection and redaction using only DataFrame functions."""

"""Detect and redact PII, using fixed patterns for structured values and a skip-chain CRF for free-form ones."""

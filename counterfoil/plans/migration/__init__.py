"""Evolving the transactions table."""

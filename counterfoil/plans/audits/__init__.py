"""Auditing the stored ledger."""

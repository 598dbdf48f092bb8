"""Partitioned storage for the ledger."""

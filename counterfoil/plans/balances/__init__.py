"""Balances, statements and account activity."""

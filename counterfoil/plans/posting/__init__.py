"""Posting payment commands."""

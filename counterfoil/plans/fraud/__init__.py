"""Fraud analysis."""

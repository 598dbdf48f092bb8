"""Fraud analysis on the graph of users, their devices, cards and IP addresses, and their transfers."""

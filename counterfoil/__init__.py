"""Posting, replication, audits and analytics for double-entry payment ledgers, on Apache Spark."""

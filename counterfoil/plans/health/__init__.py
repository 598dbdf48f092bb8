"""Database SLOs and alerts."""

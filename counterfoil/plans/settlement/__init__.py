"""Settlement latency monitoring."""

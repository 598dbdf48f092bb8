"""Data sources and sinks: extracts, message brokers, scratch storage and warehouse tables."""

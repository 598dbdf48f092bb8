"""Account ingestion."""

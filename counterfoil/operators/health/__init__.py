"""Service-level metrics and alerts for the ledger database, computed from its query log and server scrapes."""

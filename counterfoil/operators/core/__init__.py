"""Generic operators that contain no ledger logic and are resistant to key skew."""

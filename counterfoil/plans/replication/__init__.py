"""Change data capture (CDC), replication and their consistency checks."""

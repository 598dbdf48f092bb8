"""Analysis of stored JSON responses from providers."""

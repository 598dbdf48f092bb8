"""Reports on settled payments."""

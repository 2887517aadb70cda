"""Read-only reports on the warehouse."""

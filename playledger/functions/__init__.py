"""Column expressions for UTC dates, time zones and JSON feed payloads."""

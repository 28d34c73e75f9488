"""Data sources: declared schemas, event topics, raw tables and landing zone readers."""

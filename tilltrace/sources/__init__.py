"""Data sources: raw tables, the site registry and the report service."""

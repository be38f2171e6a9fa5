"""Data sinks: published tables, CSV exports, databases and quarantine storage."""

"""Data quality audits for feeds, loads and cross-source reconciliation."""

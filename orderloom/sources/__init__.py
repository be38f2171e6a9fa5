"""Data sources: landing tables, paginated feeds and file exports."""

"""Schema definitions for the landed inputs and the published tables."""

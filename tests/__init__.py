"""Tests for the orderloom library."""

"""Forecasting, scoring and matching models built on order and catalogue data."""

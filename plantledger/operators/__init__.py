"""Reusable DataFrame operators: relational helpers, statistics and time series."""

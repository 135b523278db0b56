"""Reusable DataFrame operators: joins, sampling, deduplication, statistics,
counter arithmetic, validation and data generation."""

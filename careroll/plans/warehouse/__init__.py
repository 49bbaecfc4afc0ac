"""Warehouse models built on the raw tables, and their data quality checks."""

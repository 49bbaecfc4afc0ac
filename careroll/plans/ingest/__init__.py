"""Ingestion of downloaded CSV files into raw tables: landing, inspection, profiling and loading."""

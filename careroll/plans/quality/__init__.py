"""Registry data quality audits: profiling, drift, dropped rows, conflicts and repairs."""

"""Spark jobs for a registry of care facilities that is published as dated snapshots."""

__version__ = "0.1.0"

"""Standalone queries for each intermediate pipeline stage.

Use these to inspect the data between steps when debugging a published metric. They are built
from the same operators as the jobs.
"""

"""Readers and writers: downloads, landed files, extracts, tables and boundaries."""

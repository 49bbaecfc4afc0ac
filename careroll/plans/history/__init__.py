"""Reports on registry changes between snapshots."""

"""Reports on access to care: licensing, capacity, services and distances."""

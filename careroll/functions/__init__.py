"""Column expressions for text, numbers, CSV fields, contact details and planar geometry."""

"""Area boundaries and the tables used to render maps."""

"""End-to-end jobs over the layered store and the named query catalog."""

"""Transformations from raw trips to a star schema, shared by all load paths."""

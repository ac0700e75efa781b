"""Warehouse table definitions and atomic multi-table commits."""

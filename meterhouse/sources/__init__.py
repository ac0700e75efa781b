"""Data sources: trip files, lookup files, archives and scratch storage."""

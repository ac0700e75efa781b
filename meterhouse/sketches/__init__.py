"""Probabilistic sketches and samples for approximate queries over large datasets."""

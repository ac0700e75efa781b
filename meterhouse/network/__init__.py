"""Graph analytics with zones as nodes and trip flows as edges.

A single aggregation reduces the trips to one row per zone pair. Iterative algorithms run as joins
over that table and materialize intermediate results to scratch tables to truncate lineage.
"""

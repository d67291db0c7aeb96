"""Sketch-based approximate aggregations for queries that do not need exact results."""

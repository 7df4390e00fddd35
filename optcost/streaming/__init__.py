"""Structured Streaming versions of the costing: continuous costing, dedup, windows, totals, catalog upkeep."""

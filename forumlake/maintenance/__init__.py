"""Warehouse maintenance: data layout, statistics and trial copies."""

"""Batch jobs: each reads tables from a warehouse, applies operators and writes the result."""

"""Text preprocessing for language models: cleaning, deduplication, scoring, formatting and packing.

Nothing else in the library depends on this package.
"""

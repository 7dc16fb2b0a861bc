"""Operators that prepare training data for language models: filtering, deduplication, mixing and encoding.

Nothing else in the library imports this package.
"""

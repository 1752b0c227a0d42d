"""Operators that prepare text corpora and conversations for training language
models: filtering, deduplication, decontamination, scoring and packing.

Nothing else in the library imports this package.
"""

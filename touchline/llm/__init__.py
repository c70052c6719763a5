"""Operators that prepare text for training language models: cleaning, deduplication, scoring, mixing, encoding.

Every operator takes and returns DataFrames. Nothing else in the library imports this subpackage.
"""

"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to whole tables. Nothing else in the package imports this one.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` applies each one to
the standard tables. Nothing outside this subpackage imports it.
"""

"""Operators that prepare text and vectors for training language models.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` holds thin
jobs over a folder of input tables.  Rows of a documents table are known by
``doc_id``; a NULL text counts as an empty one unless an operator says else.
"""

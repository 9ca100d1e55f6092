"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to whole tables.
A document table has the columns ``doc_id`` and ``text``; other columns are ignored unless a
docstring says otherwise.  A null text counts as an empty one.
"""

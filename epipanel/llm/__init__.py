"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to
the stored tables.  Nothing outside this subpackage imports it.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` binds them to the
tables of a data folder.
"""

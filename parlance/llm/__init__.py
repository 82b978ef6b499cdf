"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to whole
stored tables. Nothing outside this subpackage imports it.
"""

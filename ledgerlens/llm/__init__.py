"""Preparing text and embedding corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` applies them to tables below a folder. Nothing outside this package
imports it.
"""

"""Preparation of text corpora for training language models: one module per operator.

Every operator takes and returns DataFrames. Columns it does not need are never read into its own
work, so extra columns with any name are safe. `jobs` applies the operators to a folder of tables.
"""

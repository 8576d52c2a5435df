"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames of documents and a thin
``(spark, data_dir)`` query on top of it. Nothing else in the library
imports this package.
"""

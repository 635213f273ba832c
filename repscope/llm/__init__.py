"""Operators that prepare text and vectors for training language models.

Each module holds one operator: a general function over DataFrames, with its
parameters as arguments, and a ``..._table`` function of (spark, data_dir)
that applies it to a folder of Parquet tables. Nothing else in the library
imports this subpackage.
"""

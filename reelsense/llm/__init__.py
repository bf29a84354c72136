"""Operators that turn a text corpus into language-model training data.

Each module holds one operator as functions over DataFrames.  Functions named
after a job take ``(spark, data_dir)`` and read the whole table they need.
Nothing outside this subpackage imports it.
"""

"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general interface and one job of ``(spark, data_dir)``
that applies it to a whole table. Nothing else in the library imports this package.
"""

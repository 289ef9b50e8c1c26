"""Operators that prepare text corpora for language-model training.

Each module holds one operator, which takes and returns DataFrames, and the
job of ``(spark, data_dir)`` that applies it to a stored table.  Nothing else
in the library imports this package.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames and, at its end, the job
``name(spark, data_dir)`` that runs it with production parameters over a whole
table. Nothing outside this subpackage depends on it.
"""

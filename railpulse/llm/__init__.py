"""Operators that prepare text, page and vector collections for training language models.

Nothing else in the package imports this subpackage.  ``jobs`` holds one
function of ``(spark, tables_dir)`` per job; every other module holds one
operator on DataFrames.
"""

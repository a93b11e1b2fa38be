"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a job that applies it to a table of the
input folder. Nothing else in the library imports this subpackage.
"""

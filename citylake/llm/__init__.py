"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters, and a job that applies it to the ``documents`` table of a
data folder.  Nothing else in the library imports this subpackage.
"""

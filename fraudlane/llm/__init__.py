"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage depends on it.  Every operator takes DataFrames and
returns DataFrames; ``queries`` applies each one to the tables of a data folder.
"""

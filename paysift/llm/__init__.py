"""Operators that prepare text corpora for training language models, as Spark jobs.

Each module holds one operator or a helper that several share; ``queries`` applies
the operators to the tables of a data folder. Nothing else in the library
imports this package.
"""

"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface: it takes DataFrames
and returns DataFrames.  ``queries.py`` applies the operators with production
parameters to the tables of one folder.
"""

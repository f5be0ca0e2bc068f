"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and names the columns it reads, so
further columns of a table never get in its way.  ``jobs`` applies the operators
to the stored tables of a corpus folder.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a ``*_from``
function that applies it to the tables of a folder.  Nothing else in the
library imports this subpackage.
"""

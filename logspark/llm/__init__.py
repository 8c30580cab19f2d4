"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder.  Nothing outside this subpackage
imports it.
"""

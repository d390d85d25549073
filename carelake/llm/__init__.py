"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
`queries` applies them to the stored tables. Nothing else in the package
imports this subpackage.
"""

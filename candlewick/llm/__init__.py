"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies the operators
to a folder of landed tables. Nothing else in the library imports this package.
"""

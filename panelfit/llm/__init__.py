"""Operators that prepare text corpora for language model training.

Each module contains one operator and documents how it handles null, empty, duplicate and very large input. Operators
that add columns overwrite any with the same name and pass all others through. Nothing outside this package imports it.
"""

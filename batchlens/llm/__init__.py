"""Operators for preparing language-model training text: cleaning, deduplication, tokens and search.

Every operator takes a DataFrame and the names of the columns it reads, ignores all other
columns, and returns a new DataFrame. Nothing else in the library imports this package.
"""

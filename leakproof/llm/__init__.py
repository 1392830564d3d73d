"""Operators for preparing language-model training text, and their queries.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of Parquet tables.  Nothing else in the library
imports this package.
"""

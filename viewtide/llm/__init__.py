"""Text corpus and embedding preparation for language model training.

Each operator is a separate module of DataFrame transformations. ``queries`` applies them to the tables in a data
directory with production parameters, and ``support`` contains shared utilities. Nothing else in the library
depends on this subpackage.
"""

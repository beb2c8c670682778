"""Corpus operators for training data: cleaning, deduplication, search and packing.

Each module holds one operator as DataFrame functions with general
parameters; ``queries`` applies them to whole tables of a data folder. Nothing
else in the library imports this package.
"""

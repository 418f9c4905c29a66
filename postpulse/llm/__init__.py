"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame; ``queries`` runs them on the
tables of a data folder.  Nothing outside this package imports it.
"""

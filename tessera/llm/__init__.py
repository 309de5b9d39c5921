"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies the
operators to the tables of a folder and returns digests that are easy to compare.
"""

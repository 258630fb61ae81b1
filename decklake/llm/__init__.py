"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames (formatting, filtering,
deduplication, mixing, encoding); ``jobs`` applies them to whole tables in a
folder. Nothing outside this subpackage depends on it.
"""

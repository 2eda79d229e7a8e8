"""Operators that prepare large text corpora for language-model training.

Each module holds one operator on a DataFrame of documents; ``queries`` applies
them to a folder of tables. Nothing outside this package imports it.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies the
operators to a folder of Parquet tables. Nothing outside this package imports it.
"""

"""Operators that turn raw text tables into language-model training data.

Each module holds one operator on DataFrames; ``jobs`` has one
``(spark, folder)`` function per job over stored tables.
"""

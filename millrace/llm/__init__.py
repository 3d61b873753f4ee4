"""Operators that turn raw documents into training data for language models.

Each module defines one operator, which takes and returns DataFrames, and a job that applies it to a whole table.
Nothing else in the library depends on this package.
"""

"""Operators that turn a raw text corpus into training data for language models.

Document DataFrames have an integer `doc_id` and a string `text`; vector DataFrames have an integer `vec_id` and an
array `embedding`. A *word* is a run of characters other than ASCII whitespace (space, and tab through carriage return).
Nothing else in the library depends on this package.
"""

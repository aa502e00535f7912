"""Operators that prepare text corpora for language-model training.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text`, treats null text as an empty
string, and ignores all other columns regardless of name. Nothing else in the library depends on this package.
"""

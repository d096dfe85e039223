"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with an integer `doc_id` and a string `text` column. Added columns
overwrite input columns of the same name; all other columns are preserved. Nothing else in the
library depends on this package.
"""

"""Corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with an integer `doc_id` and a string `text`. They read only the columns
they need, so extra columns have no effect, regardless of name. Null text is treated as empty,
rows with a null id are dropped, and empty input produces empty output.
"""

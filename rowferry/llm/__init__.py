"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with a `text` column and, where rows need an identifier, a `doc_id`.
Null text is always treated as an empty string. Row-wise operators preserve all input rows and columns,
including duplicate rows, and add one column, replacing any existing column with the same name.
"""

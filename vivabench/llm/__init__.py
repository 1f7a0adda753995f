"""Operators that turn a raw corpus into training data. Nothing else in the library depends on them.

They take a table of documents with a ``text`` column and, where they compare or label rows, an integer ``doc_id``.
Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- other columns may hold any value, including null, and a column with the same name as an output column is overwritten.
"""

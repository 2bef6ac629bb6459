"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. All operators handle edge cases the same way:

- Null text is treated as empty, and text of any length is processed without truncation.
- Ties are broken by the smaller id, so results do not depend on row order or partitioning.
- Duplicate rows are treated as the same document, and each gets the same result.
- An empty corpus produces an empty result.
- Extra columns are never read, regardless of their names. Operators that add columns to their input pass them
  through, except that a column with the same name as an output column is overwritten.

Each operator documents how it handles null ids and different texts that share an id.
"""

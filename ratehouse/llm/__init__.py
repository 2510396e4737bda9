"""Operators that turn a raw corpus into training data for language models.

Text operators read an integer ``doc_id`` column and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Reports have one row per input row, even if ``doc_id`` is null or duplicated. Rows with the same
  ID but different text are treated as separate documents.
- Other columns are never read, regardless of name. Functions that return documents preserve them.
- Each task holds a few megabytes of text in memory at a time, or one document if that is larger.
"""

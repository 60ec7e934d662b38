"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

- Text is never truncated. Null text is treated as empty; invalid UTF-8 is replaced with U+FFFD.
- Annotation operators preserve every row, including duplicates, and add one struct column.
  An existing column of that name is replaced; all others pass through, regardless of name.
- Sampling is hash-based, so results are deterministic across retries and partitionings.
"""

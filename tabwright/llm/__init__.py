"""Operators that turn web pages and documents into training data for language models.

All operators follow these conventions:

- Only the specified input columns are read, so other columns may have any name.
- Null text is treated as an empty string. Text is never truncated.
- Rows without an id cannot be referenced and are dropped. Rows with the same id are assumed to be duplicates:
  they all get the same result, and deduplication keeps one.
- Empty input produces an empty result with the expected schema.
"""

"""Corpus preparation for language-model training: filter, deduplicate, encode and pack.

The operators take DataFrames of documents with an integer ``doc_id`` and a string ``text``.
Unless an operator's docstring says otherwise, edge cases are handled as follows:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full, so a task's memory usage is proportional to its longest text.
- Rows are processed independently, including duplicates and rows with a null id.
- An empty input returns an empty DataFrame with the usual output schema.
- Added columns overwrite input columns of the same name. All other columns pass through
  unchanged, regardless of their names.

Nothing else in the library imports this package.
"""

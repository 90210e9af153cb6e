"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

All operators follow the same contract:

- Each input row produces one output row, so empty input produces empty output with the same columns.
- Input columns pass through unchanged, regardless of their names. The exception is a column that shares a name
  with a result column, which is overwritten.
- Each row is a separate record, so identical rows count as duplicates of each other. Where order matters, rows
  are sorted by ID with nulls last, and ties are broken by content.
- Texts are always processed in full.
"""
